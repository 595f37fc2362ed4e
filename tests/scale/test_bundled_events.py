from __future__ import annotations

import pytest

from oddsloom.churn.cohort import compute_user_anchors
from oddsloom.churn.features import LEAKAGE_COLUMNS, count_columns, build_user_totals
from oddsloom.functions.expressions import named_columns
from oddsloom.operators.spans import partial_spans
from oddsloom.plans.catalog import JOBS
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import History, Tables
from oddsloom.study import StudyConfig
from tests.support import (
    DAY,
    NOW,
    assert_rows,
    bet,
    comment,
    frame,
    history,
    market,
    shuffled_bytes,
)

COUNT_BASED_JOBS = [
    "comment_value_frequencies",
    "class_balance",
    "feature_correlations",
    "outlier_report",
    "recency_curve",
    "ols_coefficients",
]


@pytest.fixture(scope="module")
def recent_dir(spark, busy, tmp_path_factory) -> str:
    """Write the ``busy`` tables to Parquet. A fifth of the bets fall within their user's longest window."""
    tables = Tables(spark, str(tmp_path_factory.mktemp("recent")))
    for table_name, df in vars(busy).items():
        df.write.parquet(tables.path(table_name))
    return tables.folder


@pytest.mark.parametrize("name", COUNT_BASED_JOBS)
def test_bets_are_not_shuffled_even_without_broadcast_joins(
    spark, recent_dir, all_bets, name
):
    with shuffled_bytes(spark) as shuffle_size:
        JOBS[name](spark, recent_dir).toArrow()
    assert shuffle_size() < all_bets / 10


def test_user_days_are_shuffled_once(spark):
    columns = named_columns(
        userId="md5(string(id % 2000))",
        contractId="'m'",
        createdTime=f"{NOW} - id DIV 2000 * {DAY}L - id",
    )
    bets = spark.range(0, 80_000, numPartitions=2).select(*columns)
    with shuffled_bytes(spark) as baseline_size:
        materialize(bets.repartition(3, "userId"))
    with shuffled_bytes(spark) as shuffle_size:
        assert (
            compute_user_anchors(bets, frame(spark, "contracts", [market()])).count()
            == 2000
        )
    assert shuffle_size() < 1.5 * baseline_size()


def test_midday_window_boundaries_have_millisecond_precision(spark):
    anchor = NOW - 40 * DAY + DAY // 2
    boundary_times = [
        anchor - n * DAY + offset for n in (7, 30) for offset in (-1, 0, 0, 1)
    ]
    unmatched_bets = [
        bet(market=market_id, time=anchor - n * DAY + 5)
        for market_id in ("absent", None)
        for n in (0, 3, 7)
    ]
    bets = [bet(time=time) for time in (*boundary_times, anchor)] + unmatched_bets
    comments = [
        comment(str(n), time=time, likes=2)
        for n, time in enumerate((*boundary_times, anchor, anchor + 1, None))
    ]
    created_markets = [
        market(str(n), creatorId="u", createdTime=time)
        for n, time in enumerate(boundary_times)
    ]
    tables = history(
        spark,
        bets,
        [market(), *created_markets],
        [*comments, comment(time=anchor + DAY, likes=None)],
    )
    totals = build_user_totals(tables, columns=[*count_columns(), *LEAKAGE_COLUMNS])
    assert_rows(totals, [("u", 39, 3, 7, 10, 18, 6, 10, 2, 4, 3, 8, 0.0, 2, 0)])


@pytest.mark.parametrize(
    "study", [StudyConfig(), StudyConfig(windows=(70, 1), streak_gap_ms=2 * DAY + 7)]
)
def test_preaggregated_counts_match_event_counts_with_unordered_input_and_duplicate_markets(
    spark, awkward_dir, study
):
    source = Tables(spark, awkward_dir).history
    contracts = source.contracts.union(source.contracts.filter("crc32(id) % 3 = 0"))
    tables = History(
        source.bets.repartition(5), contracts, source.comments.repartition(2)
    )
    columns = [*count_columns(study), *LEAKAGE_COLUMNS, "first_time", "anchor"]
    assert_rows(
        build_user_totals(tables, study, columns),
        build_user_totals(tables, study).select(*columns),
    )


def test_streak_continues_across_overlapping_spans(spark):
    start = NOW - 50 * DAY
    times_by_partition = [
        [start, start + DAY - 1],
        [start + 1],
        [start + 2 * DAY - 1, start + 2 * DAY],
    ]
    first, second, third = (
        frame(spark, "bets", [bet(time=time) for time in times]).coalesce(1)
        for times in times_by_partition
    )
    anchors = compute_user_anchors(
        first.union(second).union(third), frame(spark, "contracts", [market()])
    )
    assert_rows(anchors, [("u", start, start + 2 * DAY, 2.0)])


def test_partial_spans_cover_all_events_across_buffer_flushes(spark):
    events = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id AS createdTime", "nullif(id % 3, 0) AS k"
    )
    spans = partial_spans(events, held_events=20_000)
    totals = spans.groupBy("k").agg(
        *named_columns(
            a="min(start_time)", b="max(end_time)", n="sum(num_events)", m="count(*)"
        )
    )
    assert_rows(
        totals,
        [
            (None, 0, 49_998, 16_667, 4),
            (1, 1, 49_999, 16_667, 4),
            (2, 2, 49_997, 16_666, 4),
        ],
    )
