"""Exploratory analysis jobs for the features: summary statistics, outliers and chart data.

Each job computes the features it needs, unless ``features_dir`` points to precomputed features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.churn import outliers
from oddsloom.churn.features import feature_columns
from oddsloom.churn.frame import load_betting_cohort, load_model_frame, outlier_columns
from oddsloom.churn.reports import BET_COUNT_COLUMNS, REPORTS
from oddsloom.functions.times import whole_days
from oddsloom.models import trend
from oddsloom.models.formulas import LABEL
from oddsloom.operators import summaries
from oddsloom.sources.tables import Tables
from oddsloom.study import DEFAULT_STUDY, StudyConfig

PREVIEW_ROWS = 5


def feature_preview(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Return the features and tenure of the first five users by id."""
    frame = load_model_frame(
        Tables(spark, data_dir), study, features_dir, feature_columns(study)
    )
    return frame.joined.drop("anchor").orderBy("userId").limit(PREVIEW_ROWS)


def feature_summary(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Compute each feature's count, mean, standard deviation and quartiles, before and after outlier trimming."""
    frame = load_model_frame(
        Tables(spark, data_dir), study, features_dir, feature_columns(study)
    )
    return REPORTS["feature_summary"].build(frame)


def outlier_report(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Report each trimmed feature's outlier threshold and the number of cohort users above it."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return REPORTS["outlier_report"].build(frame)


def class_balance(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Count active and inactive users before and after outlier trimming."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return REPORTS["class_balance"].build(frame)


def comment_value_frequencies(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Compute value counts for the comment and like features, ranked by descending frequency."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return REPORTS["comment_value_frequencies"].build(frame)


def recency_curve(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Count the users in the model frame by days since their last bet."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return REPORTS["recency_curve"].build(frame)


def feature_histograms(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Build histograms of tenure, streaks of at least one day, and bet counts."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return REPORTS["feature_histograms"].build(frame)


def idle_days_box_stats(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Compute box-plot statistics of idle days, separately for active and inactive users."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return REPORTS["idle_days_box_stats"].build(frame)


def bets_trend_line(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Regress 30-day on 7-day bet counts, with an analytic 95% confidence band."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return REPORTS["bets_trend_line"].build(frame)


def trend_band_bootstrap(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Bootstrap a 95% confidence band for the bet count trend line, without assuming equal variance."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return trend.bootstrap_band(frame.final, *BET_COUNT_COLUMNS, seed=study.seed)


def feature_correlations(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Compute pairwise covariances and correlations among idle days and the model predictors."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return REPORTS["feature_correlations"].build(frame)


def feature_pair_bins(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Build pairwise 2D histograms of idle days and the model predictors, for a pair plot."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return REPORTS["feature_pair_bins"].build(frame)


def last_bet_chi_squared(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Run chi-squared independence tests of inactivity against the date and weekday of a user's last bet."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    epoch_day = whole_days("anchor")
    return summaries.independence_tests(
        frame.final, LABEL, {"date": epoch_day, "weekday": f"pmod({epoch_day}, 7)"}
    )


def long_tail_transforms(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Apply log, winsorising and percent-rank transforms to the long-tailed counts, without dropping users."""
    frame = load_model_frame(Tables(spark, data_dir), study, features_dir)
    return outliers.transform_skewed_columns(frame.cohort, outlier_columns(study))


def iterative_outlier_trim(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Trim bet count outliers iteratively, so that the largest accounts do not mask other outliers."""
    cohort = load_betting_cohort(Tables(spark, data_dir), study, features_dir)
    return outliers.trim_outliers_iteratively(
        cohort, BET_COUNT_COLUMNS, study.outlier_sigmas
    )
