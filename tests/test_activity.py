from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from oddsloom.activity import sketches, timeline
from oddsloom.functions.expressions import named_columns
from oddsloom.plans import activity, activity_sql, topics_sql
from oddsloom.sources.tables import History
from tests.support import (
    DAY,
    HOUR,
    assert_rows,
    bet,
    frame,
    history,
    market,
    query,
    tuples,
)


def _near(true_size: int, scale: int | None = None):
    return pytest.approx(
        true_size, abs=max(2, 0.05 * (true_size if scale is None else scale))
    )


def test_timeline_files_are_ordered_by_user_and_time(
    spark, sample_dir, tmp_path, many_partitions
):
    activity.user_timeline(spark, sample_dir, str(tmp_path))
    part_files = sorted((tmp_path / "user_timeline.parquet").glob("part-*"))
    sort_columns = ["userId", "createdTime", "bet_no"]
    rows = [
        row
        for path in part_files
        for row in tuples(pq.read_table(path, columns=sort_columns))
    ]
    assert len(part_files) > 1 and rows == sorted(rows)


def test_duplicate_bets_are_numbered_across_multiple_partitions(spark, many_partitions):
    duplicate_bets = spark.range(0, 800, numPartitions=8).select(
        *named_columns(
            userId="'u'",
            createdTime="5L",
            contractId="'m'",
            outcome="'NO'",
            amount="1D",
            shares="1D",
        )
    )
    numbered = timeline.sequence_bets(
        duplicate_bets, frame(spark, "contracts", [market()])
    )
    rows = numbered.selectExpr(
        "bet_no", "gap_ms", "spark_partition_id() AS task"
    ).collect()
    assert [row[:2] for row in rows] == [(1, None), *((n, 0) for n in range(2, 801))]
    assert max(Counter(row.task for row in rows).values()) <= 200


def test_peak_minute_can_cross_hour_boundary_and_is_end_exclusive(spark):
    times = [
        HOUR - 30_000,
        HOUR - 1,
        HOUR,
        HOUR,
        HOUR + 29_999,
        HOUR + 30_000,
        DAY + HOUR,
    ]
    result = timeline.compute_trading_pace(
        history(spark, [*(bet(time=time) for time in times), bet("lone")]).bets
    )
    assert_rows(
        result, [("u", 7, 7 / 8, 15_000.0, 5, 2), ("lone", 1, 1 / 8, None, 1, 1)]
    )


def test_active_user_estimates(spark, data_dir):
    estimates = {
        row.bet_date: row
        for row in activity.approx_active_users(spark, data_dir).collect()
    }
    exact_rows = tuples(
        query(data_dir, f"{activity_sql.ACTIVE_USERS_DAILY} ORDER BY bet_date")
    )
    assert len(estimates) == len(exact_rows)
    cumulative_users = 0
    for day, num_bets, *active_counts, new_users, _ in exact_rows:
        cumulative_users += new_users
        assert estimates[day][1:] == (
            num_bets,
            *map(_near, [*active_counts, cumulative_users]),
        )


def test_active_user_estimates_are_accurate_at_high_cardinality(spark):
    bets = spark.range(400_000).select(
        *named_columns(
            userId="string(id % 250000)", createdTime=f"id DIV 10000 * {DAY}"
        )
    )
    daily_sketches = sketches.daily_user_sketches(bets)
    assert daily_sketches.selectExpr("max(length(users))").first()[0] < 33_000
    rows = sketches.estimate_active_users(daily_sketches).orderBy("bet_date").collect()
    for num_days, row in enumerate(rows, start=1):
        assert row.bet_date - rows[0].bet_date == timedelta(num_days - 1)
        assert row[2:] == tuple(
            _near(10_000 * min(num_days, window_days, 25))
            for window_days in (1, 7, 30, 99)
        )


def test_tag_audience_estimates(spark, data_dir):
    def get_users_by_tag(table_name: str) -> dict[str, set]:
        sql = f"""WITH {topics_sql.TAGGED_MARKETS_CTE}
                  SELECT tag, list(userId) FROM tagged t JOIN {table_name} ON contractId = t.id GROUP BY tag"""
        return defaultdict(
            set,
            {
                tag: set(user_ids) - {None}
                for tag, user_ids in tuples(query(data_dir, sql))
            },
        )

    market_counts = query(
        data_dir,
        f"WITH {topics_sql.TAGGED_MARKETS_CTE} SELECT tag, count(*) FROM tagged GROUP BY tag",
    )
    bettors_by_tag = get_users_by_tag("bets")
    commenters_by_tag = get_users_by_tag("market_comments")
    rows = activity.approx_tag_audience(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(tuples(market_counts))
    for row in rows:
        bettors = bettors_by_tag[row.tag]
        commenters = commenters_by_tag[row.tag]
        assert row[2:] == (
            _near(len(bettors)),
            _near(len(commenters)),
            _near(len(bettors & commenters), scale=len(bettors | commenters)),
        )
        assert (row.num_bettors == 0, row.num_commenters == 0) == (
            not bettors,
            not commenters,
        )


def test_tag_audience_estimates_are_accurate_at_high_cardinality(spark):
    def make_events(start_id: int, end_id: int):
        return spark.range(start_id, end_id).selectExpr(
            "string(id) AS userId", "string(id % 3) AS contractId"
        )

    contracts = frame(
        spark, "contracts", [market(str(n), groupSlugs=["t"]) for n in range(3)]
    )
    tables = History(make_events(0, 300_000), contracts, make_events(200_000, 400_000))
    row = sketches.estimate_tag_audiences(tables).first()
    assert row == (
        "t",
        3,
        _near(300_000),
        _near(200_000),
        _near(100_000, scale=400_000),
    )


def test_bet_quantile_estimates(spark, data_dir):
    sql = """SELECT market_type, measure, list(v) FROM (
                 SELECT upper(outcomeType) AS market_type, CASE WHEN amount > 0 THEN amount END AS stake,
                        (b.createdTime - c.createdTime)::DOUBLE AS market_age_ms
                 FROM bets b JOIN contracts c ON id = contractId WHERE outcomeType IS NOT NULL)
             UNPIVOT (v FOR measure IN (stake, market_age_ms)) GROUP BY ALL"""
    values_by_group = {
        (market_type, measure): np.array(v)
        for market_type, measure, v in tuples(query(data_dir, sql))
    }
    rows = activity.approx_bet_quantiles(spark, data_dir).collect()
    percentiles = (25, 50, 75, 90, 99)
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in values_by_group for pct in percentiles
    )
    for row in rows:
        values = values_by_group[row[:2]]
        rank = row.n * row.pct / 100
        max_rank_error = 0.001 * row.n + 1
        assert row.n == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= rank + max_rank_error
        assert (values <= row.estimate).sum() >= rank - max_rank_error


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = """CASE WHEN id % 100 = 0 THEN 'just enough' WHEN id % 250 = 1 THEN 'too few'
                   WHEN id > 400000 THEN 'late' WHEN id % 7 > 0 THEN string(id) END"""
    bets = spark.range(500_000).selectExpr(
        f"{user_id_expr} AS userId", "IF(id % 2 = 0, '', NULL) AS contractId"
    )
    counts = dict(bets.groupBy("userId").count().filter("count > 1").collect())
    non_null_count = 500_000 - counts[None]
    expected_users = [
        (
            "user",
            user_id,
            pytest.approx(counts[user_id], abs=0.002 * non_null_count),
            non_null_count,
        )
        for user_id in ("just enough", "late")
    ]
    result = sketches.estimate_heavy_hitters(bets).collect()
    assert sorted(result) == [("market", "", 250_000, 250_000), *expected_users]
