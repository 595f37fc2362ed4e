"""Jobs that analyse user activity over the full betting history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.activity import retention, sketches, timeline
from oddsloom.activity.examples import build_daily_examples
from oddsloom.sources.scratch import resolve_output_dir
from oddsloom.sources.tables import Tables, write_table
from oddsloom.study import DEFAULT_STUDY, StudyConfig


def user_timeline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all bets sorted by user and time, with sequence number, gap since the previous bet and market age."""
    tables = Tables(spark, data_dir)
    output_tables = Tables(spark, resolve_output_dir(spark, out_dir))
    return write_table(
        timeline.sequence_bets(tables.bets, tables.contracts),
        output_tables.path("user_timeline"),
    )


def betting_streaks(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Sessionize each user's full history into betting streaks."""
    return timeline.streaks(Tables(spark, data_dir).bets, study.streak_gap_ms)


def trader_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's trading rate and active hours, to distinguish bots from humans."""
    return timeline.compute_trading_pace(Tables(spark, data_dir).bets)


def history_examples(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Build one labelled example per established account and betting day."""
    return build_daily_examples(Tables(spark, data_dir).history, study)


def churn_rate_backfill(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Backfill the cohort and its inactivity rate as of the start of each month."""
    return retention.compute_monthly_churn(Tables(spark, data_dir).bets, study=study)


def active_users_daily(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts, plus new and returning users."""
    bets = Tables(spark, data_dir).bets
    return retention.count_daily_active_users(bets, away_days=study.inactive_after_days)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first bet."""
    return retention.compute_monthly_retention(Tables(spark, data_dir).bets)


def survival_curve(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the survival curve of user lifetimes, treating users who have not churned as censored."""
    return retention.estimate_lifetime_survival(Tables(spark, data_dir).bets, study)


def pause_return_rates(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    horizon_days: int = 30,
) -> DataFrame:
    """Estimate the return rate within ``horizon_days`` by length of inactivity, to choose the churn threshold."""
    return retention.estimate_return_rates(
        Tables(spark, data_dir).bets, study, horizon_days
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch of each date's bettors, and estimate active users from the sketches."""
    tables = Tables(spark, data_dir)
    output_tables = Tables(spark, resolve_output_dir(spark, out_dir))
    daily_sketches = write_table(
        sketches.daily_user_sketches(tables.bets),
        output_tables.path("daily_user_sketches"),
    )
    return sketches.estimate_active_users(daily_sketches)


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users bet on each topic tag, comment on it, or do both."""
    return sketches.estimate_tag_audiences(Tables(spark, data_dir).history)


def approx_bet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of stake size and market age, by market type."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_bet_quantiles(tables.bets, tables.contracts)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters among accounts and markets, without an exact count per key."""
    return sketches.estimate_heavy_hitters(Tables(spark, data_dir).bets)
