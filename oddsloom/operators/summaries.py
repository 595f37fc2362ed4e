"""Descriptive statistics for the charts of an exploratory analysis.

Each operator first counts rows per distinct value, map-side, and works on those counts. Operators
on integer columns then use a regular window, since counts and days have low cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, TimestampType

from oddsloom.functions.distributions import chi_squared_upper_tail
from oddsloom.functions.expressions import double, named_columns
from oddsloom.operators.ranks import quantile_of_ranks, value_ranks
from oddsloom.operators.running import over_clause
from oddsloom.sources.tables import create_small_df

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_WHISKER_IQR_MULTIPLIER = 1.5


def to_long_format(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` to one row per input row and column, with the column name in ``feature``."""
    return df.unpivot(list(keep), list(columns), "feature", value)


def numeric_values(df: DataFrame) -> DataFrame:
    """Unpivot all numeric and timestamp columns, converting timestamps to epoch milliseconds.

    Each column is padded with one null value so that it still appears when the input is empty.
    """
    stack_args = []
    for field in df.schema:
        is_time = isinstance(field.dataType, TimestampType)
        if is_time or isinstance(field.dataType, NumericType):
            value_expr = f"unix_millis({field.name})" if is_time else field.name
            stack_args.append(
                f"'{field.name}', {is_time}, CAST({value_expr} AS DOUBLE)"
            )
    null_row = df.sparkSession.range(0, 1, numPartitions=1).select()
    padded = df.unionByName(null_row, allowMissingColumns=True)
    return padded.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, is_time, value)"
    )


def describe(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of :func:`numeric_values` per group."""
    quartiles = (
        value_ranks(values, keys, "value")
        .groupBy(*keys)
        .agg(
            *named_columns(
                {name: quantile_of_ranks("value", p) for name, p in _QUARTILES.items()}
            )
        )
    )
    stats = values.groupBy(*keys).agg(
        *named_columns(
            n="count(value)",
            mean="avg(value)",
            std="stddev_samp(IF(is_time, NULL, value))",
            min_value="min(value)",
            max_value="max(value)",
        )
    )
    return stats.join(quartiles, list(keys), "left").select(
        *keys, "n", "mean", "std", "min_value", *_QUARTILES, "max_value"
    )


def shares(users: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count users per value of a categorical ``column``, with their share of each group."""
    return (
        users.groupBy(*keys, column)
        .agg(*named_columns(num_users="count(*)"))
        .select(
            "*", *named_columns(share=f"num_users / sum(num_users) {over_clause(keys)}")
        )
    )


def value_frequencies(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count users per value of each integer column, ranked by descending frequency."""
    rank = (
        f"row_number() {over_clause(['feature'], ['num_users DESC', 'feature_value'])}"
    )
    return (
        to_long_format(users, columns, value="feature_value")
        .filter("feature_value IS NOT NULL")
        .groupBy("feature", "feature_value")
        .agg(*named_columns(num_users="count(*)"))
        .select("*", *named_columns(frequency_rank=f"CAST({rank} AS BIGINT)"))
    )


def frequency_curve(users: DataFrame, column: str) -> DataFrame:
    """Count users per value of an integer column, numbering the rows in ascending order of value."""
    return (
        users.groupBy(column)
        .agg(*named_columns(num_users="count(*)"))
        .select(
            "*",
            *named_columns(
                point_no=f"CAST(row_number() {over_clause([], [column])} AS BIGINT)"
            ),
        )
    )


def histograms(values: DataFrame) -> DataFrame:
    """Compute an equal-width histogram of the integer ``value`` per ``feature``, including empty bins.

    The bin count follows the Freedman-Diaconis rule, clamped between Sturges' rule and ``2 * sqrt(n)``.
    """
    feature_window = over_clause(["feature"])
    sturges = "length(bin(n - 1)) + 1"
    freedman_diaconis = "try_divide(span * cbrt(n), 2 * (quartiles[1] - quartiles[0]))"
    num_bins = f"IF(span = 0, 1, greatest({sturges}, ceil(least(2 * sqrt(n), {freedman_diaconis}))))"
    bin_index = "least(num_bins - 1, (value - lowest) * num_bins DIV greatest(span, 1))"
    histogram_keys = ["feature", "lowest", "span", "num_bins"]
    return (
        values.filter("value IS NOT NULL")
        .groupBy("feature", *named_columns(value="CAST(value AS BIGINT)"))
        .agg(*named_columns(users="count(*)"))
        .select(
            "*",
            *named_columns(
                n=f"sum(users) {feature_window}",
                lowest=f"min(value) {feature_window}",
                span=f"max(value) {feature_window} - min(value) {feature_window}",
                quartiles=f"percentile(value, array(0.25D, 0.75D), users) {feature_window}",
            ),
        )
        .select("*", *named_columns(num_bins=num_bins))
        .groupBy(*histogram_keys, *named_columns(bin=bin_index))
        .agg(*named_columns(users="sum(users)"))
        .groupBy(*histogram_keys)
        .agg(
            *named_columns(
                occupied="map_from_entries(collect_list(struct(bin, users)))"
            )
        )
        .select("*", *named_columns(slot="explode(sequence(0, num_bins - 1))"))
        .select(
            "feature",
            *named_columns(
                bin="CAST(slot AS INT)",
                bin_low="IF(span = 0, lowest - 0.5D, lowest + slot * span / num_bins)",
                bin_high="IF(span = 0, lowest + 0.5D, lowest + (slot + 1) * span / num_bins)",
                num_users="coalesce(occupied[slot], 0)",
            ),
        )
    )


def box_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the box plot quartiles, whiskers and outlier count of an integer column per group."""
    quartiles = {
        name: f"percentile({value_col}, {double(p)}, weight) {over_clause([group_col])}"
        for name, p in _QUARTILES.items()
    }
    fence_offset = f"{double(_WHISKER_IQR_MULTIPLIER)} * (q75 - q25)"
    is_inlier = f"{value_col} BETWEEN q25 - {fence_offset} AND q75 + {fence_offset}"
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(group_col, value_col)
        .agg(*named_columns(weight="count(*)"))
        .select("*", *named_columns(quartiles))
        .groupBy(group_col, *quartiles)
        .agg(
            *named_columns(
                n="sum(weight)",
                whisker_low=f"min(IF({is_inlier}, {value_col}, NULL))",
                whisker_high=f"max(IF({is_inlier}, {value_col}, NULL))",
                num_outliers=f"sum(IF({is_inlier}, 0, weight))",
            )
        )
        .select(
            group_col, "n", *quartiles, "whisker_low", "whisker_high", "num_outliers"
        )
    )


def pair_bins(
    users: DataFrame, columns: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram of users for each pair of integer columns, omitting empty bins."""
    bounds = users.select(
        *named_columns(
            {
                name: f"struct(coalesce(min({name}), 0), coalesce(max({name}), 0))"
                for name in columns
            }
        )
    ).first()
    bin_exprs = {
        name: f"CAST(least({num_bins - 1}, ({name} - {low}L) * {num_bins} DIV {high - low or 1}L) AS INT)"
        for name, (low, high) in zip(columns, bounds, strict=True)
    }
    pairs = [f"'{a}', '{b}', {a}, {b}" for a, b in combinations(sorted(columns), 2)]
    bin_keys = ["feature_a", "feature_b", "bin_a", "bin_b"]
    return (
        users.dropna(subset=list(columns))
        .select(*named_columns(bin_exprs))
        .selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS ({', '.join(bin_keys)})"
        )
        .groupBy(*bin_keys)
        .agg(*named_columns(num_users="count(*)"))
    )


def independence_tests(
    df: DataFrame, label_col: str, factors: Mapping[str, str]
) -> DataFrame:
    """Run Pearson's chi-squared test of independence between a 0/1 ``label_col`` and each integer factor."""
    factor_window = over_clause(["feature"])
    group_counts = (
        to_long_format(
            df.select(label_col, *named_columns(factors)),
            list(factors),
            keep=[label_col],
        )
        .groupBy("feature", "value")
        .agg(*named_columns(size="count(*)", hits=f"sum({label_col})"))
        .select(
            "*",
            *named_columns(
                rate=f"sum(hits) {factor_window} / sum(size) {factor_window}"
            ),
        )
    )
    chi2_expr = "sum(try_divide(pow(hits - size * rate, 2), size * rate * (1 - rate)))"
    totals = group_counts.groupBy("feature").agg(
        *named_columns(n="sum(size)", groups="count(*)", chi2=chi2_expr)
    )
    stats_by_factor = {name: stats for name, *stats in totals.collect()}

    def build_result_row(name: str) -> tuple:
        n, num_groups, chi2 = stats_by_factor.get(name, (0, 0, None))
        if num_groups < 2 or chi2 is None:
            return name, n, num_groups, None, None, None, None
        dof = num_groups - 1
        return (
            name,
            n,
            num_groups,
            chi2,
            dof,
            chi_squared_upper_tail(chi2, dof),
            math.sqrt(chi2 / n),
        )

    return create_small_df(
        df.sparkSession,
        map(build_result_row, factors),
        "factor string, n bigint, num_groups bigint, chi2 double, dof bigint,"
        " p_value double, cramers_v double",
    )
