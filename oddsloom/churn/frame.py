"""Build the labelled, outlier-trimmed modelling table from user features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame

from oddsloom import schemas
from oddsloom.churn.cohort import compute_user_lifespans
from oddsloom.churn.features import (
    count_columns,
    feature_columns,
    build_user_features,
    build_user_totals,
)
from oddsloom.functions.expressions import double, named_columns
from oddsloom.sources import files
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import History, Tables
from oddsloom.study import DEFAULT_STUDY, StudyConfig

TENURE_COLUMNS = ("firstBetTime", "daysSinceFirstBet")
ANCHOR_COLUMNS = ("userId", "first_time", "anchor")
_LABEL_COLUMNS = ("inactive", "Streak7DayPlus")


def outlier_columns(study: StudyConfig = DEFAULT_STUDY) -> list[str]:
    """Return the long-tailed count columns whose upper outliers are excluded from the models."""
    measures = ("numBets", "numContractsCreated", "numComments")
    return [f"{measure}Last{n}Days" for measure in measures for n in study.windows]


def _tenure_columns(study: StudyConfig) -> list[Column]:
    return named_columns(
        firstBetTime="timestamp_millis(first_time)",
        daysSinceFirstBet=study.days_since("first_time"),
    )


def compute_upper_thresholds(
    df: DataFrame, columns: Sequence[str], sigmas: float
) -> dict[str, float | None]:
    """Return each column's mean plus ``sigmas`` sample standard deviations, or None for fewer than two values."""
    threshold_exprs = {
        name: f"avg({name}) + {double(sigmas)} * stddev_samp({name})"
        for name in columns
    }
    return df.select(*named_columns(threshold_exprs)).first().asDict()


@dataclass(frozen=True)
class ModelFrame:
    """The modelling dataset in its three stages: ``joined``, ``cohort`` and ``final``.

    ``joined`` holds features and tenure, one row per user. It should be materialized, since the later
    stages only filter and label it.
    """

    joined: DataFrame
    study: StudyConfig = DEFAULT_STUDY

    @classmethod
    def of_history(
        cls, history: History, study: StudyConfig = DEFAULT_STUDY
    ) -> ModelFrame:
        """Build a frame with all features and each user's ``anchor``."""
        features = build_user_features(history, study).select(
            *feature_columns(study), "anchor", *_tenure_columns(study)
        )
        return cls(materialize(features), study)

    @classmethod
    def of_counts(
        cls, history: History, study: StudyConfig = DEFAULT_STUDY
    ) -> ModelFrame:
        """Build a much cheaper frame for the same users, with only the count features and ``anchor``."""
        columns = [*count_columns(study), "anchor"]
        counts = build_user_totals(history, study, [*columns, "first_time"]).select(
            *columns, *_tenure_columns(study)
        )
        return cls(materialize(counts), study)

    @classmethod
    def of_stored_features(
        cls, features: DataFrame, bets: DataFrame, study: StudyConfig = DEFAULT_STUDY
    ) -> ModelFrame:
        """Build a frame from a stored feature table, deriving tenure from ``bets``."""
        tenure = compute_user_lifespans(bets, study).select("userId", *TENURE_COLUMNS)
        return cls(materialize(features.join(tenure, "userId")), study)

    @classmethod
    def of_stored_anchors(
        cls, features: DataFrame, anchors: DataFrame, study: StudyConfig = DEFAULT_STUDY
    ) -> ModelFrame:
        """Build a frame from stored features and their anchors. Fails unless both match the study date."""
        raise_stale_error = f"raise_error('the stored features and anchors are not those of {study.as_of}')"
        joined = features.join(anchors, "userId", "left").filter(
            f"IF(daysSinceLastBet = {study.days_since('anchor')}, true, {raise_stale_error})"
        )
        return cls(
            materialize(
                joined.select(*features.columns, "anchor", *_tenure_columns(study))
            ),
            study,
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """Users who still meet the cohort criteria when measured from their anchor, with labels added."""
        return self.joined.filter(self.study.in_cohort()).select(
            "*",
            *named_columns(
                inactive=f"CAST({self.study.is_inactive()} AS TINYINT)",
                Streak7DayPlus=f"CAST(dailyStreak > {self.study.long_streak_days} AS TINYINT)",
            ),
        )

    @cached_property
    def thresholds(self) -> dict[str, float | None]:
        """The upper threshold of each outlier column, computed on the ``joined`` stage."""
        return compute_upper_thresholds(
            self.joined, outlier_columns(self.study), self.study.outlier_sigmas
        )

    @property
    def is_typical(self) -> str:
        """SQL predicate for users strictly below all thresholds. A constant column filters out every user."""
        return " AND ".join(
            f"{name} < {double(threshold)}"
            for name, threshold in self.thresholds.items()
        )

    @cached_property
    def final(self) -> DataFrame:
        """The cohort with upper outliers removed."""
        return self.cohort.filter(self.is_typical)


def load_model_frame(
    tables: Tables,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    required_columns: Sequence[str] = (),
) -> ModelFrame:
    """Load a frame from the features in ``features_dir``, or build a new one that has ``required_columns``.

    Reusing stored features is opt-in, so a job never silently reads stale ones. If their anchors are stored
    alongside them, no other table is read.
    """
    if features_dir is None:
        count_only_columns = {*count_columns(study), *TENURE_COLUMNS, *_LABEL_COLUMNS}
        return (
            ModelFrame.of_counts
            if count_only_columns.issuperset(required_columns)
            else ModelFrame.of_history
        )(tables.history, study)
    spark = tables.spark
    feature_tables = Tables(tables.spark, features_dir)
    features = spark.read.parquet(feature_tables.path("churn_features")).select(
        *feature_columns(study)
    )
    if files.exists(spark, feature_tables.path("churn_anchors")):
        return ModelFrame.of_stored_anchors(
            features, spark.read.parquet(feature_tables.path("churn_anchors")), study
        )
    return ModelFrame.of_stored_features(features, tables.bets, study)


def load_betting_cohort(
    tables: Tables, study: StudyConfig = DEFAULT_STUDY, features_dir: str | None = None
) -> DataFrame:
    """Load the untrimmed cohort without comment features. The comments table is not read."""
    if features_dir is None:
        empty_comments = tables.spark.createDataFrame([], schemas.COMMENTS).limit(0)
        frame = ModelFrame.of_counts(
            History(tables.bets, tables.contracts, empty_comments), study
        )
    else:
        frame = load_model_frame(tables, study, features_dir)
    return frame.cohort.drop(
        *(name for name in frame.joined.columns if name.startswith("numComment"))
    )
