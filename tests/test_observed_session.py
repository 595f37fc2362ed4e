"""Tests for classifiers in a session that has used an Observation, after which Spark cannot serialize the session."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from oddsloom.models import evaluation, selection, trees


@pytest.fixture(scope="module")
def users(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    split_expr = "IF(id < 80, 'train', 'test') AS split"
    return session.range(100).selectExpr(
        "string(id) AS userId", split_expr, "id % 2 AS x", "id % 2 AS y"
    )


def test_confusion_matrix_counts_all_holdout_users(users):
    scored_df = (
        trees.train_forest_classifier(users, "y", ["x"])
        .predict(users)
        .filter("split = 'test'")
    )
    assert sorted(
        row[2] for row in evaluation.confusion_matrix(scored_df).collect()
    ) == [0, 0, 10, 10]


def test_compare_depths_scores_shallow_and_deep_classifiers(users):
    trainers = {
        "forest": partial(trees.train_forest_classifier, target="y", predictors=["x"])
    }
    assert (
        selection.compare_depths(users, trainers, [3, 30])
        .filter("prediction = actual")
        .count()
        == 200
    )


def test_classifier_predicts_after_save(users, tmp_path):
    model = trees.train_forest_classifier(users, "y", ["x"])
    model.save(str(tmp_path / "model"))
    assert model.predict(users).filter("prediction = actual").count() == 100
    assert (
        RandomForestClassificationModel.load(str(tmp_path / "model")).getNumTrees
        == trees.FOREST_TREES
    )
