"""Data quality checks on the inputs of the profit and feature jobs, and the cohort attrition funnel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from oddsloom.churn.cohort import compute_user_lifespans
from oddsloom.churn.features import build_user_totals
from oddsloom.churn.frame import ModelFrame
from oddsloom.functions.expressions import named_columns
from oddsloom.operators.joins import (
    join_dimension,
    prefilter_by_keys,
    with_market_columns,
)
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import History, create_small_df
from oddsloom.study import DEFAULT_STUDY, StudyConfig


class DataQualityError(ValueError):
    """Raised when the input data violates an assumption that the results depend on."""


def _window_is_incomplete(window_days: int) -> str:
    return f"(numBetsLast{window_days}Days = 0 OR minMarketAgeLast{window_days}Days IS NULL)"


def incomplete_windows(
    features: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per user and lookback window that has no bets, or no market with a known age."""
    window_exprs = ", ".join(
        f"IF({_window_is_incomplete(n)}, {n}, NULL)" for n in study.windows
    )
    return features.select(
        "userId",
        *named_columns(window_days=f"explode(array_compact(array({window_exprs})))"),
    )


def _build_check_results(
    df: DataFrame, checked_expr: str, failure_exprs: dict[str, str]
) -> DataFrame:
    """Return one row per check, given aggregate expressions that count checked rows and violations."""
    totals = {
        name: f"coalesce({expr}, 0)"
        for name, expr in {"num_checked": checked_expr, **failure_exprs}.items()
    }
    return df.select(*named_columns(totals)).unpivot(
        ["num_checked"], list(failure_exprs), "check_name", "num_failed"
    )


def _check_bets(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Check bets, aggregating per market before the join. Only markets with a bet before creation are rechecked."""
    markets = contracts.groupBy("id").agg(*named_columns(opened="min(createdTime)"))
    distinct_bets = bets.groupBy(*bets.columns).agg(*named_columns(copies="count(*)"))
    totals = distinct_bets.groupBy("contractId").agg(
        *named_columns(
            bets="sum(copies)",
            null_keys="sum(IF(userId IS NULL OR contractId IS NULL OR createdTime IS NULL, copies, 0))",
            null_amounts="sum(IF(amount IS NULL, copies, 0))",
            repeats="sum(copies - 1)",
            first_time="min(createdTime)",
        )
    )
    totals = materialize(
        with_market_columns(totals, markets, "true AS known", "opened", how="left")
    )
    early_bet_markets = totals.filter("first_time < opened").select(
        "contractId", "opened"
    )
    candidate_bets = prefilter_by_keys(
        bets.select("contractId", "createdTime"), early_bet_markets, "contractId"
    )
    early_bets = join_dimension(candidate_bets, early_bet_markets, "contractId").filter(
        "createdTime < opened"
    )
    return _build_check_results(
        totals.unionByName(
            early_bets.select(*named_columns(early="1L")), allowMissingColumns=True
        ),
        "sum(bets)",
        {
            "bet_null_key": "sum(null_keys)",
            "bet_null_amount": "sum(null_amounts)",
            "bet_unknown_market": "sum(IF(contractId IS NOT NULL AND known IS NULL, bets, 0))",
            "bet_before_market": "sum(early)",
            "bet_repeated": "sum(repeats)",
        },
    )


def check_inputs(history: History, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Run the data quality checks and return one row per check, with checked and failed row counts."""
    duplicate_id_count = "count(*) - count(DISTINCT id)"
    market_checks = {
        "market_repeated_id": duplicate_id_count,
        "market_resolved_without_time": "count_if(isResolved AND resolutionTime IS NULL)",
    }
    window_checks = {
        f"user_window_{n}": f"count_if{_window_is_incomplete(n)}" for n in study.windows
    }
    results = [
        _check_bets(history.bets, history.contracts),
        _build_check_results(history.contracts, "count(*)", market_checks),
        _build_check_results(
            history.comments, "count(*)", {"comment_repeated_id": duplicate_id_count}
        ),
        _build_check_results(
            build_user_totals(history, study), "count(*)", window_checks
        ),
    ]
    return reduce(DataFrame.unionByName, results).select(
        "check_name",
        "num_checked",
        "num_failed",
        *named_columns(passed="num_failed = 0"),
    )


def enforce_checks(check_results: DataFrame) -> None:
    """Raise :class:`DataQualityError` on a duplicate market id or an incomplete window.

    The other checks are non-fatal because they report issues that the jobs already handle.
    """
    is_fatal = (
        "check_name = 'market_repeated_id' OR startswith(check_name, 'user_window_')"
    )
    failures = (
        check_results.filter(f"NOT passed AND ({is_fatal})")
        .orderBy("check_name")
        .collect()
    )
    if failures:
        raise DataQualityError(
            ", ".join(f"{row.check_name}: {row.num_failed}" for row in failures)
        )


def find_orphan_markets(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return activity totals for markets that are referenced by bets but missing from the market table."""
    orphan_bets = with_market_columns(
        bets.filter("contractId IS NOT NULL"), contracts, how="left_anti"
    )
    return orphan_bets.groupBy("contractId").agg(
        *named_columns(
            num_bets="count(*)",
            num_users="count(DISTINCT userId)",
            turnover="coalesce(sum(abs(amount)), 0D)",
            first_time="min(createdTime)",
            last_time="max(createdTime)",
        )
    )


def build_cohort_funnel(bets: DataFrame, model_frame: ModelFrame) -> DataFrame:
    """Count users and their bets by the first filter that excludes them from the model frame, or as ``kept``."""
    study = model_frame.study
    steps = {
        f"idle_{study.inactive_after_days}": f"daysSinceLastBet = {study.inactive_after_days}",
        "long_gone": f"daysSinceLastBet >= {study.gone_from_days}",
        "too_new": "NOT inCohort",
        "no_known_market": "stays IS NULL",
        "left_cohort": "NOT stays",
        "outlier": "typical IS NOT TRUE",
        "kept": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in steps.items()
    )
    user_flags = model_frame.joined.select(
        "userId",
        *named_columns(stays=study.in_cohort(), typical=model_frame.is_typical),
    )
    users = (
        compute_user_lifespans(bets, study)
        .join(user_flags, "userId", "left")
        .select(*named_columns(status=f"CASE {when_clauses} END"), "numBets")
    )
    all_statuses = create_small_df(
        bets.sparkSession,
        [(name, None) for name in steps],
        "status string, numBets bigint",
    )
    return (
        users.unionByName(all_statuses)
        .groupBy("status")
        .agg(
            *named_columns(
                num_users="count(numBets)", num_bets="coalesce(sum(numBets), 0)"
            )
        )
    )
