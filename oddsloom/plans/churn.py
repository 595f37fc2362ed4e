"""Jobs that build and validate the churn features and the model frame."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsloom.churn import checks, outcomes
from oddsloom.churn.cohort import compute_user_lifespans, compute_user_anchors
from oddsloom.churn.features import (
    LEAKAGE_COLUMNS,
    feature_columns,
    build_user_features,
)
from oddsloom.churn.frame import ANCHOR_COLUMNS, load_model_frame
from oddsloom.session import run_concurrently
from oddsloom.sources.scratch import materialize, resolve_output_dir
from oddsloom.sources.tables import Tables, write_table
from oddsloom.study import DEFAULT_STUDY, StudyConfig


def user_lifespan(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return each bettor's first and last bet times and whether they are in the churn cohort."""
    return compute_user_lifespans(Tables(spark, data_dir).bets, study)


def churn_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Write each cohort user's activity features for the 7 and 30 days before their last bet.

    First and last bet times are written to ``churn_anchors``, so that downstream jobs need only the output
    directory. Users with a window that is missing markets or market ages are written to ``incomplete_windows``.
    """
    output_tables = Tables(spark, resolve_output_dir(spark, out_dir))
    features = materialize(build_user_features(Tables(spark, data_dir).history, study))
    results = {
        "churn_features": features.select(*feature_columns(study)),
        "churn_anchors": features.select(*ANCHOR_COLUMNS),
        "incomplete_windows": checks.incomplete_windows(features, study),
    }
    return run_concurrently(
        spark,
        *(
            partial(write_table, df, output_tables.path(name))
            for name, df in results.items()
        ),
    )[0]


def churn_features_capped(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Build the features excluding activity after each user's last bet, and count that activity as leakage."""
    features = build_user_features(
        Tables(spark, data_dir).history, study, cap_at_anchor=True
    )
    return features.select(*feature_columns(study), *LEAKAGE_COLUMNS)


def model_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Add tenure and labels to the stored features, drop upper outliers, and write the result."""
    output_tables = Tables(spark, resolve_output_dir(spark, out_dir))
    if features_dir is None:
        churn_features(spark, data_dir, output_tables.folder, study)
    frame = load_model_frame(
        Tables(spark, data_dir), study, features_dir or output_tables.folder
    )
    return write_table(frame.final.drop("anchor"), output_tables.path("model_frame"))


def feature_checks(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    strict: bool = False,
) -> DataFrame:
    """Count data quality violations in the inputs; with ``strict``, fail on those that invalidate results."""
    report = checks.check_inputs(Tables(spark, data_dir).history, study)
    if strict:
        report = materialize(report)
        checks.enforce_checks(report)
    return report


def orphan_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets that are referenced by bets but missing from the contracts table."""
    tables = Tables(spark, data_dir)
    return checks.find_orphan_markets(tables.bets, tables.contracts)


def cohort_funnel(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Count users at each filtering stage, from all bettors to the model frame."""
    tables = Tables(spark, data_dir)
    return checks.build_cohort_funnel(
        tables.bets, load_model_frame(tables, study, features_dir)
    )


def market_outcome_features(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Count each user's won, lost and cancelled markets that resolved before their last bet."""
    tables = Tables(spark, data_dir)
    anchors = compute_user_anchors(tables.bets, tables.contracts, study)
    return outcomes.summarize_recent_resolutions(
        tables.bets, tables.contracts, anchors, max(study.windows)
    )


def churn_by_profit(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Compare inactivity rates across deciles of realised profit."""
    tables = Tables(spark, data_dir)
    users = load_model_frame(tables, study, features_dir).final
    return outcomes.compute_inactivity_by_profit(
        outcomes.with_realised_profit(users, tables.bets, tables.contracts)
    )
