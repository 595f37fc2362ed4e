from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.times import count_lookback_dates, utc_date, whole_days
from oddsloom.operators import summaries
from oddsloom.operators.components import connected_components
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.ranks import quantile_of_ranks, value_ranks
from oddsloom.operators.running import (
    PRECEDING_ROWS_FRAME,
    over_clause,
    with_preceding_aggregates,
    with_trailing_aggregates,
)
from oddsloom.operators.spans import SPAN_SCHEMA, merge_spans
from tests.support import DAY, HOUR, assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def _make_skewed_df(spark):
    return spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id % 41)) AS k",
        "id * 7919 % 3001 AS place",
        "IF(id % 11 = 0, NULL, id % 13 - 4) AS v",
    )


def test_days_are_floored_before_and_after_epoch(spark):
    times_df = spark.createDataFrame([(-1,), (0,), (DAY - 1,), (DAY,)], "t bigint")
    dates = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), date(1970, 1, 2)]
    assert_rows(
        times_df.selectExpr(whole_days("t"), utc_date("t")),
        zip([-1, 0, 0, 1], dates, strict=True),
    )


@pytest.mark.parametrize("window", [7, 63, 64, 150])
def test_n_day_lookback_spans_n_plus_one_dates(spark, window):
    times_df = spark.range(500).selectExpr(
        f"id * {DAY // 2} AS t", f"{200 * DAY + HOUR} AS anchor"
    )
    assert (
        times_df.selectExpr(count_lookback_dates("t", "anchor", window)).first()[0]
        == window + 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_equi_join(spark, how):
    fact_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("A", 1), ("", 1), (None, 1)], "k string, j int"
    )
    dim_rows = [("a", 1, "x"), ("", 1, "y"), (None, 1, "z")]
    dim_df = spark.createDataFrame(dim_rows, "k string, j int, v string")
    assert_rows(
        join_dimension(fact_df, dim_df, "k", "j", how=how),
        fact_df.join(dim_df, ["k", "j"], how),
    )


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_preceding_aggregates_match_native_window(spark, keys):
    df = _make_skewed_df(spark)
    window = over_clause(keys, ["place"], PRECEDING_ROWS_FRAME)
    expected_df = df.select(
        "*",
        *named_columns(
            s=f"coalesce(sum(v) {window}, 0)",
            m=f"max(v) {window}",
            t=f"sum(v) {over_clause(keys)}",
        ),
    )
    actual_df = with_preceding_aggregates(
        df, keys, ["place"], sums={"s": "v"}, maxima={"m": "v"}, totals={"t": "v"}
    )
    assert_rows(actual_df, expected_df)


def test_preceding_aggregates_spread_hot_key_across_partitions_and_sort_output(spark):
    actual_df = with_preceding_aggregates(
        _make_skewed_df(spark), ["k"], ["place"], sums={"s": "1L"}
    )
    rows = actual_df.selectExpr("k", "place", "spark_partition_id() AS task").collect()
    assert rows == sorted(rows)
    assert np.bincount([row.task for row in rows]).max() < len(rows) / 5


def test_trailing_aggregates_match_sliding_window(spark):
    events_df = spark.range(2000).selectExpr(
        "id % 2 AS k", "(id - 900) * (id % 3 + 1) * 15000 AS t"
    )
    events_df = (
        events_df.groupBy("k", "t").count().selectExpr("*", "t % 7 = 0 AS marked")
    )
    window = over_clause(["k"], ["t"], "RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW")
    expected_df = events_df.select(
        "*",
        *named_columns(
            s=f"sum(count) {window}", seen=f"max(IF(marked, t, NULL)) {window}"
        ),
    )
    actual_df = with_trailing_aggregates(
        events_df, ["k"], "t", 300_000, sums={"s": "count"}, latest={"seen": "marked"}
    )
    assert_rows(actual_df.drop("block"), expected_df)
    amounts_df = with_trailing_aggregates(
        events_df, ["k"], "t", 300_000, sums={}, amounts={"s": "count"}
    )
    assert_rows(amounts_df.drop("block"), expected_df.drop("seen"))


def test_quantiles_are_interpolated(spark):
    df = _make_skewed_df(spark).selectExpr("k", "v * sqrt(place % 90) AS v")
    levels = [0, 0.25, 0.5, 0.99, 1]
    actual = value_ranks(df, ["k"], "v").groupBy("k")
    actual = actual.agg(
        *named_columns(
            {f"q{n}": quantile_of_ranks("v", p) for n, p in enumerate(levels)}
        )
    )
    groups = df.dropna().toPandas().groupby("k").v
    assert_rows(
        actual, [(k, *np.quantile(values, levels).tolist()) for k, values in groups]
    )


def test_spans_merge_when_nested_adjacent_or_within_max_gap(spark):
    spans = [
        ("u", 0, 100, 1),
        ("u", 5, 6, 2),
        ("u", 110, 120, 3),
        ("u", 131, 131, 4),
        ("u", 131, 131, 5),
    ]
    merged_df = merge_spans(
        spark.createDataFrame([*spans, ("v", 121, 125, 1)], SPAN_SCHEMA), max_gap_ms=10
    )
    assert_rows(merged_df, [("u", 0, 120, 6), ("u", 131, 131, 9), ("v", 121, 125, 1)])


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(150)]
    edges += [("hub", f"leaf{n}") for n in range(100)] + [
        ("leaf1", "hub"),
        ("", "alone"),
    ]
    edges += [tuple(f"n{n}" for n in rng.sample(range(120), 2)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).toPandas()
    assert set(actual.groupby("component").node.agg(frozenset)) == set(
        map(frozenset, components.values())
    )


def test_histograms_handle_constant_and_zero_inflated_features(spark):
    values = [("same", 4)] * 3 + [("spike", 0)] * 8 + [("spike", 12), ("spike", None)]
    spike_bins = [
        ("spike", n, 2.0 * n, 2.0 * n + 2, count)
        for n, count in enumerate([8, 0, 0, 0, 0, 1])
    ]
    actual_df = summaries.histograms(
        spark.createDataFrame(values, "feature string, value bigint")
    )
    assert_rows(actual_df, [("same", 0, 3.5, 4.5, 3), *spike_bins])


def test_box_plot_whiskers_include_values_on_iqr_fence(spark):
    values = [("a", v) for v in (-3, 1, 2, 3, 6)] + [("lone", 9)]
    actual_df = summaries.box_stats(
        spark.createDataFrame(values, "k string, v bigint"), "k", "v"
    )
    assert_rows(
        actual_df,
        [("a", 5, 1.0, 2.0, 3.0, 1, 6, 1), ("lone", 1, 9.0, 9.0, 9.0, 9, 9, 0)],
    )


def test_independence_tests_require_two_groups_and_two_classes(spark):
    df = spark.range(10).selectExpr("id", "id % 2 AS mixed", "1 AS same")
    assert_rows(
        summaries.independence_tests(df, "mixed", {"f": "0L"}),
        [("f", 10, 1, *[None] * 4)],
    )
    assert_rows(
        summaries.independence_tests(df, "same", {"f": "id"}),
        [("f", 10, 10, *[None] * 4)],
    )
