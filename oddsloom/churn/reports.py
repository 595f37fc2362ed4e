"""Standard churn study reports, all built from one shared :class:`ModelFrame`."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from oddsloom.churn.frame import ModelFrame
from oddsloom.churn.outliers import outlier_counts
from oddsloom.functions.expressions import named_columns
from oddsloom.models import linear, trend
from oddsloom.models.formulas import (
    IDLE_DAYS,
    LABEL,
    LINEAR_PREDICTORS,
    REGRESSOR_PREDICTORS,
)
from oddsloom.operators import summaries

PAIRED_COLUMNS = (IDLE_DAYS, *REGRESSOR_PREDICTORS)
BET_COUNT_COLUMNS = ("numBetsLast7Days", "numBetsLast30Days")
COMMENT_COUNT_COLUMNS = (
    "numCommentLikesLast7Days",
    "numCommentLikesLast30Days",
    "numCommentsLast7Days",
    "numCommentsLast30Days",
)


class ReportSpec(NamedTuple):
    """A report's key columns and the function that builds it."""

    key: tuple[str, ...]
    build: Callable[[ModelFrame], DataFrame]


def _union_stages(**stages: DataFrame) -> DataFrame:
    stage_dfs = (
        df.select(*named_columns(stage=f"'{name}'"), "*") for name, df in stages.items()
    )
    return reduce(DataFrame.unionByName, stage_dfs)


def _build_feature_summary(frame: ModelFrame) -> DataFrame:
    joined, final = (
        summaries.numeric_values(df.drop("anchor"))
        for df in (frame.joined, frame.final)
    )
    return summaries.describe(
        _union_stages(joined=joined, final=final), ["stage", "feature"]
    )


def _build_class_balance(frame: ModelFrame) -> DataFrame:
    return summaries.shares(
        _union_stages(cohort=frame.cohort, final=frame.final), ["stage"], LABEL
    )


def _build_histograms(frame: ModelFrame) -> DataFrame:
    tenure = summaries.to_long_format(frame.joined, ["daysSinceFirstBet"])
    activity = summaries.to_long_format(
        frame.final, ["dailyStreak", *BET_COUNT_COLUMNS]
    )
    return summaries.histograms(
        tenure.unionByName(activity.filter("feature <> 'dailyStreak' OR value > 0"))
    )


_FEATURE_PAIR_KEY = ("feature_a", "feature_b")
REPORTS = {
    "feature_summary": ReportSpec(("stage", "feature"), _build_feature_summary),
    "outlier_report": ReportSpec(("feature",), outlier_counts),
    "class_balance": ReportSpec(("stage", LABEL), _build_class_balance),
    "comment_value_frequencies": ReportSpec(
        ("feature", "feature_value"),
        lambda frame: summaries.value_frequencies(frame.final, COMMENT_COUNT_COLUMNS),
    ),
    "recency_curve": ReportSpec(
        (IDLE_DAYS,), lambda frame: summaries.frequency_curve(frame.final, IDLE_DAYS)
    ),
    "feature_histograms": ReportSpec(("feature", "bin"), _build_histograms),
    "idle_days_box_stats": ReportSpec(
        (LABEL,), lambda frame: summaries.box_stats(frame.final, LABEL, IDLE_DAYS)
    ),
    "bets_trend_line": ReportSpec(
        ("point_no",),
        lambda frame: trend.analytic_band(frame.final, *BET_COUNT_COLUMNS),
    ),
    "feature_correlations": ReportSpec(
        _FEATURE_PAIR_KEY,
        lambda frame: linear.correlation_table(frame.final, PAIRED_COLUMNS),
    ),
    "feature_pair_bins": ReportSpec(
        (*_FEATURE_PAIR_KEY, "bin_a", "bin_b"),
        lambda frame: summaries.pair_bins(frame.final, PAIRED_COLUMNS),
    ),
    "ols_coefficients": ReportSpec(
        ("term",),
        lambda frame: linear.coefficient_table(
            frame.final, IDLE_DAYS, LINEAR_PREDICTORS
        ),
    ),
    "ols_diagnostics": ReportSpec(
        (),
        lambda frame: linear.diagnostics(
            frame.final, IDLE_DAYS, LINEAR_PREDICTORS, order_by="userId"
        ),
    ),
}


def unpivot_report(name: str, df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Unpivot a report's non-key columns to long format, so that different reports share one schema."""
    value_columns = [column for column in df.columns if column not in key_columns]
    numeric_df = df.select(
        *named_columns(
            report=f"'{name}'",
            row_key=f"concat_ws('|', array({', '.join(f'string({k})' for k in key_columns)}))",
        ),
        *named_columns({column: f"double({column})" for column in value_columns}),
    )
    return numeric_df.unpivot(
        ["report", "row_key"], value_columns, "field", "cell_value"
    )
