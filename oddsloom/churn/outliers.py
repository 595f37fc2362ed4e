"""Outlier reporting, transforms and iterative trimming for long-tailed activity counts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from oddsloom.churn.frame import ModelFrame, compute_upper_thresholds
from oddsloom.functions.expressions import double, named_columns
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import over_clause
from oddsloom.operators.summaries import to_long_format
from oddsloom.sources.scratch import cached, materialize


def outlier_counts(frame: ModelFrame) -> DataFrame:
    """Report each outlier column's ``joined`` and ``cohort`` thresholds and how many cohort users exceed each."""
    joined_thresholds = frame.thresholds
    cohort_thresholds = compute_upper_thresholds(
        frame.cohort, list(joined_thresholds), frame.study.outlier_sigmas
    )

    def build_row_expr(name: str) -> str:
        joined_threshold = double(joined_thresholds[name])
        cohort_threshold = double(cohort_thresholds[name])
        return f"""struct(
            '{name}' AS feature,
            {joined_threshold} AS joined_threshold,
            {cohort_threshold} AS cohort_threshold,
            count_if({name} > {joined_threshold}) AS above_joined,
            count_if({name} > {cohort_threshold}) AS above_cohort,
            count(*) - count_if({name} < {joined_threshold}) AS num_dropped)"""

    report = frame.cohort.select(
        *named_columns(
            report=f"array({', '.join(map(build_row_expr, joined_thresholds))})"
        )
    )
    return report.selectExpr("inline(report)")


def transform_skewed_columns(
    users: DataFrame, columns: Sequence[str], cap_quantile: float = 0.99
) -> DataFrame:
    """Compute the log, log z-score, capped value and percent rank for each user and count column.

    The transforms are computed once per distinct value and joined back to the users. The lookup table is
    materialized first so that Spark knows it is small and can avoid shuffling the users.
    """
    long_df = to_long_format(users, columns, keep=["userId"], value="raw_value")
    feature_window = over_clause(["feature"])
    log_stddev = (
        f"sqrt(sum(users * pow(log_value - log_mean, 2)) {feature_window} / (n - 1))"
    )
    transforms = (
        long_df.groupBy("feature", "raw_value")
        .agg(*named_columns(users="count(*)", log_value="log1p(raw_value)"))
        .select(
            "*",
            *named_columns(
                n=f"sum(users) {feature_window}",
                below=f"sum(users) {over_clause(['feature'], ['raw_value'])} - users",
                log_mean=f"sum(users * log_value) {feature_window} / sum(users) {feature_window}",
                cap=f"percentile(raw_value, {double(cap_quantile)}, users) {feature_window}",
            ),
        )
        .select(
            "feature",
            "raw_value",
            "log_value",
            *named_columns(
                log_z=f"IF(users < n, (log_value - log_mean) / {log_stddev}, NULL)",
                capped_value="least(CAST(raw_value AS DOUBLE), cap)",
                rank_share="below / greatest(n - 1, 1)",
            ),
        )
    )
    return join_dimension(
        long_df, materialize(transforms), "feature", "raw_value", how="left"
    )


def trim_outliers_iteratively(
    users: DataFrame, columns: Sequence[str], sigmas: float = 3.0
) -> DataFrame:
    """Trim users above mean + ``sigmas`` standard deviations in any count column, repeating until convergence.

    All users are returned: ``dropped_round`` is the 1-based iteration that trimmed a user, or null if
    they were retained. Each iteration reads only the distinct combinations of counts and just lowers
    a per-column limit, so the query plan does not grow with the number of iterations.
    """
    limits_by_round: list[dict[str, int]] = []
    combinations = materialize(
        users.groupBy(*columns).agg(*named_columns(users="count(*)"))
    )
    with cached(combinations):
        while next_limits := _compute_next_limits(
            combinations,
            columns,
            sigmas,
            limits_by_round[-1] if limits_by_round else {},
        ):
            limits_by_round.append(next_limits)

    def first_exceeded_round(name: str) -> str:
        limit_literals = ", ".join(f"{limits[name]}L" for limits in limits_by_round)
        exceeded_flags = f"transform(CAST(array({limit_literals}) AS ARRAY<BIGINT>), step -> {name} > step)"
        return f"nullif(array_position({exceeded_flags}, true), 0)"

    earliest_round = (
        f"array_min(array({', '.join(map(first_exceeded_round, columns))}))"
    )
    return users.select(
        "userId",
        *columns,
        *named_columns(dropped_round=f"CAST({earliest_round} AS INT)"),
    )


def _compute_next_limits(
    combinations: DataFrame,
    columns: Sequence[str],
    sigmas: float,
    limits: dict[str, int],
) -> dict[str, int] | None:
    """Return each column's inclusive upper limit after one more iteration, or None if it would drop no users."""
    within_limits = (
        " AND ".join(f"{name} <= {limit}L" for name, limit in limits.items()) or "true"
    )
    decimal_weight = "CAST(users AS DECIMAL(18, 0))"
    agg_exprs = [
        f"struct(sum({decimal_weight} * {c}), sum({decimal_weight} * {c} * {c}), max({c}))"
        for c in columns
    ]
    n, *column_stats = (
        combinations.filter(within_limits)
        .selectExpr("coalesce(sum(users), 0)", *agg_exprs)
        .first()
    )
    if n < 2:
        return None
    max_values = {
        name: max_value
        for name, (_, _, max_value) in zip(columns, column_stats, strict=True)
    }
    next_limits = {
        name: min(
            max_value, _integer_threshold(n, int(total), int(sum_squares), sigmas)
        )
        for name, (total, sum_squares, max_value) in zip(
            columns, column_stats, strict=True
        )
    }
    return None if next_limits == max_values else next_limits


def _integer_threshold(n: int, total: int, sum_squares: int, sigmas: float) -> int:
    """Return floor(mean + sigmas * stddev), using exact arithmetic so that ties never depend on summation order."""
    variance = Fraction(n * sum_squares - total * total, n * (n - 1))
    return (total + math.isqrt(math.floor((Fraction(sigmas) * n) ** 2 * variance))) // n
