"""Tests for physical plan properties that matter only on large tables."""

from __future__ import annotations

import re

import pytest

from oddsloom.activity import retention, timeline
from oddsloom.activity.examples import build_daily_examples
from oddsloom.churn.features import recent_events, build_user_features
from oddsloom.functions.expressions import named_columns
from oddsloom.ingest.fields import extract_fields
from oddsloom.ingest.records import select_accepted, validate_lines
from oddsloom.ingest.text import extract_text
from oddsloom.operators.joins import join_dimension
from oddsloom.profit.positions import compute_binary_profits
from oddsloom.sources.json_array import load_stored_dump
from oddsloom.sources.keyed import KeyedTable
from oddsloom.sources.tables import History, Tables
from oddsloom.topics.tags import compute_cooccurrence
from tests.support import DAY, NOW, frame, market, settings

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count_skew_joins(df) -> int:
    df.toArrow()
    return _get_executed_plan(df).count("skew=true")


@pytest.fixture
def skewed(spark):
    """Yield a skewed history: a third of the bets share one user and day, and another third share one market."""
    bets_df = spark.range(0, 90_000, numPartitions=8).select(
        *named_columns(
            userId="IF(id % 3 = 0, 'hot', string(id % 5000))",
            contractId="IF(id % 3 = 1, '0', string(id % 499))",
            createdTime=f"{NOW - 40 * DAY} - id",
            amount="1D",
            shares="1D",
            outcome="'YES'",
        )
    )
    contracts_df = frame(spark, "contracts", [market(str(n)) for n in range(499)])
    with settings(spark, LARGE_SCALE_CONF):
        yield History(bets_df, contracts_df, frame(spark, "market_comments", []))


def test_binary_profits_use_skew_join_for_hot_market(skewed):
    assert _count_skew_joins(compute_binary_profits(skewed.bets, skewed.contracts)) == 1


def test_recent_events_use_skew_joins_for_hot_user_and_market(skewed):
    assert _count_skew_joins(recent_events(skewed)) == 2


def test_daily_examples_use_skew_join_for_hot_user_day(skewed):
    assert _count_skew_joins(build_daily_examples(skewed)) == 1


def test_join_dimension_uses_skew_join_between_aggregations_on_join_key(skewed):
    last_bets_df = skewed.bets.groupBy("userId").agg(
        *named_columns(last="max(createdTime)")
    )
    joined_df = join_dimension(skewed.bets, last_bets_df, "userId")
    wait_times_df = joined_df.groupBy("userId").agg(
        *named_columns(waited="sum(last - createdTime)")
    )
    assert _count_skew_joins(wait_times_df) == 1


def test_keyed_table_read_uses_skew_join_for_hot_key(spark, skewed, tmp_path):
    table = KeyedTable(spark, str(tmp_path), skewed.bets.schema, ["userId"])
    table.merge(skewed.bets)
    table.merge(skewed.bets)
    assert (
        _count_skew_joins(table.read(only=skewed.bets.select("userId").distinct())) == 1
    )


def test_unbounded_tables_are_not_broadcast_above_threshold(skewed):
    for df in (
        compute_binary_profits(skewed.bets, skewed.contracts),
        build_user_features(skewed),
    ):
        assert "Broadcast" not in _get_executed_plan(df)


def test_core_plans_have_no_python_udfs_or_nested_loop_joins(spark, sample_dir):
    history = Tables(spark, sample_dir).history
    for df in (
        compute_binary_profits(history.bets, history.contracts),
        recent_events(history),
        build_user_features(history),
        build_daily_examples(history),
        timeline.compute_trading_pace(history.bets),
        retention.compute_monthly_churn(history.bets),
        compute_cooccurrence(history.contracts),
    ):
        assert not re.search(
            "Python|InArrow|Cartesian|NestedLoop", _get_executed_plan(df)
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = _get_executed_plan(timeline.streaks(Tables(spark, sample_dir).bets))
    assert "ReadSchema: struct<userId:string,createdTime:bigint>" in plan
    assert "PushedFilters: [IsNotNull(userId), IsNotNull(createdTime)]" in plan


def test_validation_parses_each_line_once_regardless_of_field_count(spark, sample_dir):
    lines_df = Tables(spark, sample_dir).export_lines("contracts")
    plan = _get_executed_plan(
        select_accepted(validate_lines(lines_df, "contracts"), "contracts")
    )
    fallback_parses = re.findall(r"if \(isnull\(_listed#\d+\)\) \S*parseJson", plan)
    assert plan.count("parseJson") - len(fallback_parses) == len(fallback_parses) == 1


def test_json_parsing_uses_single_scan_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    lines_df = Tables(spark, sample_dir).export_lines("comments")
    for df in (
        validate_lines(lines_df, "comments"),
        extract_text(lines_df),
        extract_fields(lines_df, ["content.content[*]"]),
    ):
        assert (
            not re.search("Python|Arrow|Exchange", _get_executed_plan(df))
            and _get_executed_plan(df).count("FileScan") == 1
        )


def test_recent_events_push_time_filter_down_to_every_event_scan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = _get_executed_plan(recent_events(Tables(spark, sample_dir).history))
    scans = [
        line
        for line in plan.splitlines()
        if re.search("ReadSchema.*(userId|creatorId).*createdTime", line)
    ]
    assert len(scans) >= 3
    assert all(
        re.search(r"PushedFilters: [^]]*GreaterThanOrEqual\(createdTime", scan)
        for scan in scans
    )


def test_first_pass_over_dump_does_not_shuffle_body_column(spark, sample_dir):
    plan_lines = _get_executed_plan(
        load_stored_dump(Tables(spark, sample_dir)).scans()
    ).splitlines()
    first_body_index = next(i for i, line in enumerate(plan_lines) if "body" in line)
    assert not any("Exchange" in line for line in plan_lines[first_body_index:])
