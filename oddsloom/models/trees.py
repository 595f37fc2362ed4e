"""Random forests and gradient-boosted trees, trained with MLlib on the users whose ``split`` is ``train``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.wrapper import JavaEstimator, JavaModel
from pyspark.sql import DataFrame

from oddsloom.functions.expressions import double, named_columns
from oddsloom.models.deep_forest import TOP_TREE_DEPTH, DeepForest, deepen_forest
from oddsloom.models.layout import repartition_deterministically

FOREST_TREES = 100
# With a few thousand users, held-out error is lowest at depths 5 to 7. ``forest_depth_selection`` measures it.
FOREST_DEPTH = 7
# Deeper forests have too many nodes for MLlib alone, so they are trained as a ``DeepForest``.
MAX_MLLIB_DEPTH = 8
BOOSTED_TREES = 100
BOOSTED_DEPTH = 6
LEARNING_RATE = 0.3
# Maximum number of quantile bins per predictor, which limits the candidate split thresholds.
BINS = 32


@dataclass(frozen=True)
class TreeModel:
    """A trained regressor. ``ensemble`` is None if the training set was empty."""

    target: str
    predictors: Sequence[str]
    ensemble: JavaModel | DeepForest | None

    def predict(self, users: DataFrame) -> DataFrame:
        """Return each user's ``split``, ``actual`` target value and ``prediction``."""
        if self.ensemble is None:
            scored = users.select("*", *named_columns(prediction=double(None)))
        elif isinstance(self.ensemble, DeepForest):
            scored = self.ensemble.with_mean(
                _assemble_features(users, self.predictors), "prediction"
            )
        else:
            scored = self.ensemble.transform(_assemble_features(users, self.predictors))
        return scored.select(
            "userId", "split", *named_columns(actual=self.target), "prediction"
        )

    def save(self, path: str) -> None:
        """Overwrite ``path`` with the ensemble, if any. Uses MLlib's format except for a ``DeepForest``."""
        if isinstance(self.ensemble, DeepForest):
            self.ensemble.save(path)
        elif self.ensemble is not None:
            self.ensemble.write().overwrite().save(path)

    def importances(self) -> list[tuple[str, float]]:
        """Return each predictor with its normalised impurity-based feature importance, in descending order."""
        if self.ensemble is None:
            return []
        is_deep = isinstance(self.ensemble, DeepForest)
        scores = (
            self.ensemble.importances()
            if is_deep
            else self.ensemble.featureImportances.toArray()
        )
        pairs = zip(self.predictors, scores.tolist(), strict=True)
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


class TreeClassifier(TreeModel):
    """A trained binary classifier for a 0/1 target."""

    def predict(self, users: DataFrame) -> DataFrame:
        """Return the same columns as :meth:`TreeModel.predict`, plus the ``probability`` of class 1."""
        if self.ensemble is None:
            scored = users.select("*", *named_columns(probability=double(None)))
        elif isinstance(self.ensemble, DeepForest):
            scored = self.ensemble.with_mean(
                _assemble_features(users, self.predictors), "probability"
            )
        else:
            scored = self.ensemble.transform(_assemble_features(users, self.predictors))
            scored = scored.withColumn("probability", vector_to_array("probability")[1])
        return scored.select(
            "userId",
            "split",
            *named_columns(actual=self.target),
            "probability",
            *named_columns(prediction="CAST(probability > 0.5D AS TINYINT)"),
        )


def _assemble_features(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(predictors), outputCol="features").transform(
        df
    )


def _training_users(
    users: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    return users.filter("split = 'train'").select(
        "userId", *predictors, *named_columns(label=f"CAST({target} AS DOUBLE)")
    )


def _fit_forest(
    estimator: JavaEstimator, users: DataFrame, predictors: Sequence[str]
) -> JavaModel | DeepForest | None:
    # Each pass evaluates every row for all trees, so even a small partition keeps a task busy.
    train_df, num_rows = repartition_deterministically(
        users, "userId", rows_for_one_task=300
    )
    if not num_rows:
        return None
    train_df = _assemble_features(train_df, predictors)
    depth = estimator.getMaxDepth()
    is_deep = depth > MAX_MLLIB_DEPTH
    # Copying drops the training summary, whose session is not serialisable once it has observed metrics.
    forest = estimator.fit(
        train_df, {estimator.maxDepth: TOP_TREE_DEPTH} if is_deep else None
    ).copy()
    return deepen_forest(forest, train_df, depth) if is_deep else forest


def train_forest_regressor(
    users: DataFrame,
    target: str,
    predictors: Sequence[str],
    seed: int = 42,
    depth: int = FOREST_DEPTH,
    bins: int = BINS,
) -> TreeModel:
    """Train a random forest regressor that considers all predictors at each split."""
    estimator = RandomForestRegressor(
        numTrees=FOREST_TREES,
        maxDepth=depth,
        maxBins=bins,
        featureSubsetStrategy="all",
        seed=seed,
    )
    train_df = _training_users(users, target, predictors)
    return TreeModel(target, predictors, _fit_forest(estimator, train_df, predictors))


def train_forest_classifier(
    users: DataFrame,
    target: str,
    predictors: Sequence[str],
    seed: int = 42,
    depth: int = FOREST_DEPTH,
    bins: int = BINS,
) -> TreeModel:
    """Train a random forest classifier for a 0/1 target, even if only one class is present."""
    estimator = RandomForestClassifier(
        numTrees=FOREST_TREES,
        maxDepth=depth,
        maxBins=bins,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    train_df = _training_users(users, target, predictors).withMetadata(
        "label", label_metadata
    )
    return TreeClassifier(
        target, predictors, _fit_forest(estimator, train_df, predictors)
    )


def train_boosted_regressor(
    users: DataFrame,
    target: str,
    predictors: Sequence[str],
    seed: int = 42,
    num_trees: int = BOOSTED_TREES,
    depth: int = BOOSTED_DEPTH,
    bins: int = BINS,
) -> TreeModel:
    """Train gradient-boosted regression trees with squared loss.

    Under this loss, users with identical predictors are equivalent to one row with their mean target,
    weighted by their count. Boosting makes hundreds of passes, so it runs on these pre-aggregated rows.
    """
    estimator = GBTRegressor(
        maxIter=num_trees,
        maxDepth=depth,
        maxBins=bins,
        # MLlib fits each tree to twice the residual, so halve the step size to get the intended learning rate.
        stepSize=LEARNING_RATE / 2,
        lossType="squared",
        weightCol="weight",
        seed=seed,
    )
    weighted_df = (
        _training_users(users, target, predictors)
        .groupBy(*predictors)
        .agg(*named_columns(label="avg(label)", weight="count(*)"))
    )
    train_df, num_rows = repartition_deterministically(weighted_df, *predictors)
    return TreeModel(
        target,
        predictors,
        estimator.fit(_assemble_features(train_df, predictors)) if num_rows else None,
    )
