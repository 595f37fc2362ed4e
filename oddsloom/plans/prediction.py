"""Jobs that train tree ensembles and clustering models on the model frame and evaluate on held-out users.

Features are computed on demand unless ``features_dir`` points to a directory of precomputed features.
``depth`` is the maximum tree depth (at most 30), and ``bins`` caps the split candidates per predictor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsloom.churn.frame import load_model_frame
from oddsloom.models import evaluation, trees
from oddsloom.models.formulas import (
    CLASSIFIER_PREDICTORS,
    IDLE_DAYS,
    LABEL,
    REGRESSOR_PREDICTORS,
    SEGMENT_COLUMNS,
)
from oddsloom.models.segments import segment_users
from oddsloom.models.selection import compare_depths
from oddsloom.models.splits import with_holdout
from oddsloom.session import run_concurrently
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import Tables, create_small_df
from oddsloom.study import DEFAULT_STUDY, StudyConfig

# Trainers for the study's tree ensembles. Each takes users with a split column and a seed, and returns a fitted model.
ENSEMBLES = {
    "forest_regressor": partial(
        trees.train_forest_regressor, target=IDLE_DAYS, predictors=REGRESSOR_PREDICTORS
    ),
    "boosted_regressor": partial(
        trees.train_boosted_regressor, target=IDLE_DAYS, predictors=REGRESSOR_PREDICTORS
    ),
    "forest_classifier": partial(
        trees.train_forest_classifier, target=LABEL, predictors=CLASSIFIER_PREDICTORS
    ),
}
_FORESTS = ("forest_regressor", "forest_classifier")


def _load_split_users(
    tables: Tables,
    study: StudyConfig,
    features_dir: str | None,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    return materialize(
        with_holdout(
            load_model_frame(tables, study, features_dir, required_columns).final,
            study.seed,
        )
    )


def _train_and_score_users(
    ensemble_name: str,
    tables: Tables,
    study: StudyConfig,
    features_dir: str | None,
    predictors: Sequence[str],
    **shape: int,
) -> DataFrame:
    users = _load_split_users(tables, study, features_dir, predictors)
    return ENSEMBLES[ensemble_name](
        users, predictors=predictors, seed=study.seed, **shape
    ).predict(users)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Assign the modelled users to a deterministic 80/20 train/test split shared by all models."""
    return _load_split_users(Tables(spark, data_dir), study, features_dir).select(
        "userId", LABEL, "split"
    )


def forest_regressor(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = REGRESSOR_PREDICTORS,
    depth: int = trees.FOREST_DEPTH,
    bins: int = trees.BINS,
) -> DataFrame:
    """Predict idle days with a random forest, and report the train and test error."""
    tables = Tables(spark, data_dir)
    predictions = _train_and_score_users(
        "forest_regressor",
        tables,
        study,
        features_dir,
        predictors,
        depth=depth,
        bins=bins,
    )
    return evaluation.with_split_errors(predictions)


def boosted_regressor(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = REGRESSOR_PREDICTORS,
    depth: int = trees.BOOSTED_DEPTH,
    bins: int = trees.BINS,
) -> DataFrame:
    """Predict idle days with gradient-boosted trees, and report the train and test error."""
    tables = Tables(spark, data_dir)
    predictions = _train_and_score_users(
        "boosted_regressor",
        tables,
        study,
        features_dir,
        predictors,
        depth=depth,
        bins=bins,
    )
    return evaluation.with_split_errors(predictions)


def forest_classifier(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = CLASSIFIER_PREDICTORS,
    depth: int = trees.FOREST_DEPTH,
    bins: int = trees.BINS,
) -> DataFrame:
    """Classify users as active or inactive with a random forest, and report the train and test error."""
    tables = Tables(spark, data_dir)
    predictions = _train_and_score_users(
        "forest_classifier",
        tables,
        study,
        features_dir,
        predictors,
        depth=depth,
        bins=bins,
    )
    return evaluation.with_split_errors(predictions)


def churn_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = CLASSIFIER_PREDICTORS,
    depth: int = trees.FOREST_DEPTH,
    bins: int = trees.BINS,
) -> DataFrame:
    """Compute the random forest classifier's confusion matrix on the test set."""
    tables = Tables(spark, data_dir)
    predictions = _train_and_score_users(
        "forest_classifier",
        tables,
        study,
        features_dir,
        predictors,
        depth=depth,
        bins=bins,
    )
    return evaluation.confusion_matrix(predictions.filter("split = 'test'"))


def churn_class_report(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = CLASSIFIER_PREDICTORS,
    depth: int = trees.FOREST_DEPTH,
    bins: int = trees.BINS,
) -> DataFrame:
    """Report the random forest classifier's precision, recall and F1 on the test set."""
    matrix = churn_confusion_matrix(
        spark, data_dir, study, features_dir, predictors, depth, bins
    )
    return evaluation.class_report(matrix)


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Rank the predictors of both random forests by impurity-based feature importance."""
    users = _load_split_users(Tables(spark, data_dir), study, features_dir)
    forests = run_concurrently(
        spark, *(partial(ENSEMBLES[name], users, seed=study.seed) for name in _FORESTS)
    )
    return create_small_df(
        spark,
        [
            (name, feature, importance, rank)
            for name, forest in zip(_FORESTS, forests, strict=True)
            for rank, (feature, importance) in enumerate(forest.importances(), start=1)
        ],
        "model string, feature string, importance double, importance_rank int",
    )


def forest_depth_selection(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
    predictors: Sequence[str] = (),
    depths: Sequence[int] = (3, 6, 12, 30),
    bins: int = 128,
) -> DataFrame:
    """Train both random forests at each depth, and select the best depth for each by validation error.

    If given, ``predictors`` overrides the default predictors of both forests.
    """
    train_kwargs = {"seed": study.seed, "bins": bins} | (
        {"predictors": predictors} if predictors else {}
    )
    users = _load_split_users(Tables(spark, data_dir), study, features_dir, predictors)
    return compare_depths(
        users,
        {name: partial(ENSEMBLES[name], **train_kwargs) for name in _FORESTS},
        depths,
    )


def user_segments(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    features_dir: str | None = None,
) -> DataFrame:
    """Cluster the modelled users into five behavioural segments, to compare churn across them."""
    users = load_model_frame(
        Tables(spark, data_dir), study, features_dir, SEGMENT_COLUMNS
    ).final
    segmented_users = segment_users(users, SEGMENT_COLUMNS, seed=study.seed)
    return segmented_users.select("userId", LABEL, "segment", "distance")
