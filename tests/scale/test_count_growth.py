from __future__ import annotations

import pytest

from oddsloom.churn.cohort import weight_bets_by_market_matches
from oddsloom.functions.expressions import named_columns
from oddsloom.operators import joins, spans
from oddsloom.plans.catalog import JOBS
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import Tables
from tests.support import (
    DAY,
    NOW,
    assert_rows,
    bet,
    frame,
    market,
    settings,
    shuffled_bytes,
)

ONE_FILE_PER_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "4m",
}


def _make_markets_df(spark, num_markets: int):
    template_df = frame(spark, "contracts", [market()]).drop("id")
    return (
        spark.range(num_markets)
        .selectExpr("md5(string(id)) AS id")
        .crossJoin(template_df.hint("broadcast"))
        .coalesce(1)
    )


def _write_daily_bettor_tables(
    spark, output_dir, num_users: int, files_per_core: int
) -> str:
    """Write synthetic, time-ordered tables: each user bets once a day on a dedicated market, for 8 days per core."""
    num_cores = spark.sparkContext.defaultParallelism
    tables = Tables(spark, str(output_dir))
    bets = spark.range(
        0, num_users * 8 * num_cores, numPartitions=files_per_core * num_cores
    ).select(
        *named_columns(
            userId=f"md5(string(id % {num_users}))",
            contractId=f"md5(string(id % {num_users}))",
        ),
        *named_columns(amount="1D", outcome="'YES'", shares="2D"),
        *named_columns(
            createdTime=f"{NOW - DAY} - id DIV {num_users} * {DAY}L + pmod(hash(id), {DAY})"
        ),
    )
    comments = frame(spark, "market_comments", [])
    for table_name, df in {
        "bets": bets,
        "contracts": _make_markets_df(spark, num_users),
        "comments": comments,
    }.items():
        df.write.parquet(tables.path(table_name))
    return tables.folder


def _measure_shuffle(spark, job_name: str, data_dir: str) -> int:
    with settings(spark, ONE_FILE_PER_SPLIT_CONF), shuffled_bytes(
        spark
    ) as shuffle_size:
        JOBS[job_name](spark, data_dir).toArrow()
    return shuffle_size()


def test_ids_are_not_reshuffled_per_input_split(spark, tmp_path):
    few_files_dir, many_files_dir = (
        _write_daily_bettor_tables(spark, tmp_path / str(files), 1000, files)
        for files in (1, 8)
    )
    assert _measure_shuffle(
        spark, "class_balance", many_files_dir
    ) < 1.1 * _measure_shuffle(spark, "class_balance", few_files_dir)


def test_coalesce_events_preserves_rows_and_scales_partition_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    events = spark.range(0, 250 * num_cores, numPartitions=6 * num_cores)
    for events_per_task, tasks_per_core in ((250, 1), (100, 3), (1, 6)):
        coalesced = spans.coalesce_events(events, events_per_task)
        assert coalesced.rdd.getNumPartitions() == tasks_per_core * num_cores
        assert sorted(coalesced.collect()) == events.collect()
    assert spans.coalesce_events(events.filter("id < 0")).isEmpty()


def test_bets_on_unknown_markets_are_not_shuffled(spark, busy, all_bets):
    with shuffled_bytes(spark) as shuffle_size:
        weighted = materialize(
            weight_bets_by_market_matches(busy.bets, busy.contracts.filter("id > '8'"))
        )
    assert (
        weighted.filter("weight = 0").count()
        == busy.bets.filter("contractId <= '8'").count()
        > 0
    )
    assert shuffle_size() < all_bets / 50


@pytest.mark.parametrize("sieve_words", [1, 8, joins.SIEVE_WORDS])
def test_weights_are_exact_for_any_bloom_filter_size(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    bets = [bet(market=str(n), time=n) for n in range(600)] + [
        bet(market=None, time=600)
    ]
    contracts = [market(str(n)) for n in range(600) for _ in range(n % 3)] + [
        market(None)
    ]
    weighted = weight_bets_by_market_matches(
        frame(spark, "bets", bets), frame(spark, "contracts", contracts)
    )
    assert_rows(weighted, [("u", n, n % 3) for n in range(601)])


def test_shuffle_per_user_day_is_under_twice_the_id_and_timestamp_baseline(
    spark, tmp_path
):
    data_dir = _write_daily_bettor_tables(spark, tmp_path, 1000, 1)
    events = Tables(spark, data_dir).bets.select("userId", "createdTime")
    with settings(spark, ONE_FILE_PER_SPLIT_CONF), shuffled_bytes(
        spark
    ) as baseline_size:
        materialize(events.sortWithinPartitions(*events.columns).repartition("userId"))
    assert _measure_shuffle(spark, "outlier_report", data_dir) < 2 * baseline_size()


@pytest.mark.parametrize("name", ["recency_curve", "ols_coefficients"])
def test_shuffle_grows_at_most_linearly_with_user_count(spark, tmp_path, name):
    small_dir, large_dir = (
        _write_daily_bettor_tables(spark, tmp_path / str(scale), 500 * scale, scale)
        for scale in (1, 8)
    )
    assert _measure_shuffle(spark, name, large_dir) <= 8 * _measure_shuffle(
        spark, name, small_dir
    )
