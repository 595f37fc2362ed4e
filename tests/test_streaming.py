from __future__ import annotations

import json

import pytest

from oddsloom.plans import ingestion_sql, live, live_sql
from oddsloom.profit.positions import compute_binary_profits
from oddsloom.streaming.comments import CommentLinks, bets_and_comments
from oddsloom.streaming.exports import DistinctBets, LoadedBets
from oddsloom.streaming.markets import HourlyVolume, PositionProfits
from oddsloom.streaming.replay import ChangedInputError
from oddsloom.streaming.users import InactivityAlerts, Streaks, UserActivity
from tests.support import (
    DAY,
    HOUR,
    NOW,
    SCHEMAS,
    SimulatedCrash,
    assert_rows,
    bet,
    comment,
    frame,
    market,
    query,
    stop_before_marker,
    write_tables,
)

LIVE_TABLE_BY_JOB = {
    "stream_ingest_bets": LoadedBets,
    "stream_dedup_bets": DistinctBets,
    "stream_position_profits": PositionProfits,
    "stream_market_hourly_volume": HourlyVolume,
    "stream_user_activity": UserActivity,
    "stream_streaks": Streaks,
    "stream_inactivity_alerts": InactivityAlerts,
    "stream_comments_after_bets": CommentLinks,
}


class Inbox:
    """A Parquet streaming source backed by a directory that tests append rows to."""

    def __init__(self, spark, base_dir, table: str = "bets") -> None:
        self.spark = spark
        self.table = table
        self.path = str(base_dir / table)
        (base_dir / table).mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(self.path)

    def deliver(self, *rows: dict):
        frame(self.spark, self.table, rows).write.mode("append").parquet(self.path)
        return self.stream


@pytest.mark.parametrize("name", LIVE_TABLE_BY_JOB)
def test_batch_replay_after_crash_is_idempotent(spark, awkward_dir, tmp_path, name):
    job = getattr(live, name)
    original_apply = LIVE_TABLE_BY_JOB[name].apply
    applied_batch_ids = []

    def apply_then_crash_once(table, batch_df, batch_id: int) -> None:
        original_apply(table, batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LIVE_TABLE_BY_JOB[name], "apply", apply_then_crash_once)
        with pytest.raises(Exception, match=str(SimulatedCrash())):
            job(spark, awkward_dir, str(tmp_path))
        resumed_df = job(spark, awkward_dir, str(tmp_path))
    assert applied_batch_ids == [0, 1, 1, 2]
    assert_rows(resumed_df, query(awkward_dir, getattr(live_sql, name.upper())))


@pytest.mark.parametrize(
    ("name", "stop_at"),
    [
        ("stream_market_hourly_volume", "hours/0000000001"),
        ("stream_user_activity", "users/0000000001"),
        ("stream_inactivity_alerts", "/alerts/0000000002"),
        ("stream_comments_after_bets", "/links/0000000001"),
    ],
)
def test_recovers_from_mid_batch_crash_without_data_loss(
    spark, awkward_dir, tmp_path, name, stop_at
):
    job = getattr(live, name)
    with stop_before_marker(stop_at):
        job(spark, awkward_dir, str(tmp_path))
    assert_rows(
        job(spark, awkward_dir, str(tmp_path)),
        query(awkward_dir, getattr(live_sql, name.upper())),
    )


def test_rejected_lines_are_quarantined(spark, awkward_dir, tmp_path):
    live.stream_ingest_bets(spark, awkward_dir, str(tmp_path))
    rejects = query(
        awkward_dir, f"{ingestion_sql.INGEST_REJECTS} AND kind = 'bets'"
    ).drop_columns("kind")
    assert_rows(LoadedBets(spark, f"{tmp_path}/loaded_bets").quarantine.read(), rejects)


def test_out_of_range_timestamp_loads_with_null_date(spark, tmp_path):
    table = LoadedBets(spark, f"{tmp_path}/loaded")
    source = Inbox(spark, tmp_path, "bet_lines")
    table.catch_up(
        source.deliver({"line_id": 1, "shard": 1, "line": json.dumps(bet(time=2**62))})
    )
    assert_rows(table.read().select("createdTime", "bet_date"), [(2**62, None)])


def test_hourly_volume_merges_late_bets_and_quarantines_bad_timestamps_without_state_store(
    spark, tmp_path
):
    table = HourlyVolume(spark, str(tmp_path))
    source = Inbox(spark, tmp_path)
    now_ns = NOW * 10**6
    table.catch_up(source.deliver(bet(time=HOUR), bet(time=90 * DAY), bet(time=now_ns)))
    table.catch_up(source.deliver(bet(time=2 * HOUR - 1, amount=-2.5)))
    assert_rows(
        table.read().select("num_bets", "bought", "sold"),
        [(2, 1.0, 2.5), (1, 1.0, 0.0)],
    )
    assert_rows(table.quarantine.read(), [("m", now_ns, 1.0)])
    assert not (tmp_path / "progress" / "state").exists()


def test_rerun_ingests_new_input_rows(spark, tmp_path):
    bets = [bet(time=i % 60 * HOUR) for i in range(500)]
    for num_bets in (100, 500, 500):
        data_dir = write_tables(tmp_path / "data", bets=bets[:num_bets])
        assert_rows(
            live.stream_streaks(spark, data_dir, str(tmp_path / "out")),
            [("u", 0, 59 * HOUR, num_bets, 2)],
        )


def test_rerun_raises_when_ingested_row_was_modified(spark, tmp_path):
    original, modified = (
        write_tables(tmp_path / str(amount), bets=[bet(amount=amount)])
        for amount in (10.0, 12.0)
    )
    live.stream_market_hourly_volume(spark, original, str(tmp_path))
    with pytest.raises(ChangedInputError, match="lacks 1 of the rows"):
        live.stream_market_hourly_volume(spark, modified, str(tmp_path))
    assert_rows(
        HourlyVolume(spark, f"{tmp_path}/hourly_volume")
        .read()
        .select("num_bets", "bought"),
        [(1, 10.0)],
    )


def test_new_bet_from_high_volume_user_rewrites_only_one_day(spark, tmp_path):
    table = UserActivity(spark, str(tmp_path))
    step = 30 * DAY // 200_000
    table.apply(
        spark.range(200_000).selectExpr("'u' AS userId", f"id * {step} AS createdTime"),
        0,
    )
    last_time = 31 * DAY + DAY // 2
    table.apply(
        frame(spark, "bets", [bet(time=last_time)]).select("userId", "createdTime"), 1
    )
    assert (
        table.instants.written_in(1).count() == 1
        and table.instants.read().filter("day = 0").isEmpty()
    )
    bets_7d, bets_30d = (
        1 + sum(n * step >= last_time - days * DAY for n in range(200_000))
        for days in (7, 30)
    )
    assert_rows(table.read(), [("u", 0, last_time, 200_001, bets_7d, 7, bets_30d, 30)])


def test_incremental_profits_match_full_recompute_after_each_batch(spark, tmp_path):
    contracts_df = frame(spark, "contracts", [market()])
    source = Inbox(spark, tmp_path)
    all_bets = []
    table = PositionProfits(spark, str(tmp_path), contracts_df)
    for batch in (
        [bet(time=9), bet("v", amount=None)],
        [bet(time=2), bet("v")],
        [bet(time=None)],
    ):
        all_bets += batch
        table.catch_up(source.deliver(*batch))
        assert_rows(
            table.read(),
            compute_binary_profits(frame(spark, "bets", all_bets), contracts_df),
        )
    assert_rows(table.positions.written_in(2).select("userId"), [("u",)])


def test_late_bet_merges_two_streaks_in_running_query(spark, tmp_path):
    table = Streaks(spark, str(tmp_path))
    source = Inbox(spark, tmp_path)
    table.catch_up(source.deliver(bet(time=0), bet(time=2 * DAY)))
    assert table.read().count() == 2
    streaming_query = table.start(source.deliver(bet(time=DAY)), every="1 second")
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert_rows(table.read(), [("u", 0, 2 * DAY, 3, 2)])


def test_alert_is_raised_on_event_time_then_closed_then_retracted(spark, tmp_path):
    table = InactivityAlerts(spark, str(tmp_path))
    source = Inbox(spark, tmp_path)
    steps = [
        ([bet(time=0), bet("other", time=31 * DAY - 1)], []),
        ([bet("other", time=31 * DAY)], [("u", 0, 31 * DAY, None, 31)]),
        ([bet("other", time=35 * DAY)], [("u", 0, 31 * DAY, None, 35)]),
        ([bet(time=33 * DAY)], [("u", 0, 31 * DAY, 33 * DAY, 33)]),
        ([bet(time=DAY)], [("u", DAY, 32 * DAY, 33 * DAY, 32)]),
        ([bet(time=10 * DAY)], []),
    ]
    for bets, expected_alerts in steps:
        table.catch_up(source.deliver(*bets))
        assert_rows(table.read(), expected_alerts)


def test_bets_and_comments_join_regardless_of_arrival_order(spark, tmp_path):
    bet_source = Inbox(spark, tmp_path)
    comment_source = Inbox(spark, tmp_path, "market_comments")
    table = CommentLinks(spark, str(tmp_path))
    stream = bets_and_comments(bet_source.stream, comment_source.stream)
    comment_source.deliver(comment("early", time=2 * HOUR))
    table.catch_up(stream)
    assert_rows(table.read(), [("early", "u", "m", 2 * HOUR, 0, 0.0, None)])
    bet_source.deliver(
        bet(time=HOUR - 1),
        bet(time=HOUR),
        bet(time=2 * HOUR, amount=None),
        bet("v", time=HOUR),
    )
    table.catch_up(stream)
    comment_source.deliver(comment("early", time=2 * HOUR), comment("late", time=HOUR))
    table.catch_up(stream)
    expected = [
        ("early", "u", "m", 2 * HOUR, 2, 1.0, 2 * HOUR),
        ("late", "u", "m", HOUR, 2, 2.0, HOUR),
    ]
    assert_rows(table.read(), expected)


def test_large_bet_outside_window_does_not_cause_precision_loss(spark, tmp_path):
    bets_df = frame(
        spark,
        "bets",
        [bet(time=HOUR // 2, amount=1e15), bet(time=5 * HOUR // 2, amount=0.1)],
    )
    comments_df = frame(
        spark,
        "market_comments",
        [comment("big", time=HOUR), comment("small", time=3 * HOUR + 9)],
    )
    table = CommentLinks(spark, str(tmp_path))
    table.apply(bets_and_comments(bets_df, comments_df), 0)
    assert dict(table.read().select("id", "net_amount").collect()) == {
        "big": 1e15,
        "small": 0.1,
    }
