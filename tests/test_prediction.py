from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from oddsloom.models import evaluation, trees
from oddsloom.models.formulas import (
    CLASSIFIER_PREDICTORS,
    REGRESSOR_PREDICTORS,
    SEGMENT_COLUMNS,
)
from oddsloom.models.segments import segment_users
from oddsloom.models.splits import with_holdout
from oddsloom.plans import churn_sql, prediction
from tests import textbook
from tests.support import assert_rows, query

JOB_NAMES = [
    "boosted_regressor",
    "forest_regressor",
    "forest_classifier",
    "forest_feature_importance",
    "user_segments",
]


@pytest.fixture(scope="module")
def users(data_dir):
    return query(data_dir, churn_sql.MODEL_FRAME).to_pandas()


@pytest.fixture(scope="module")
def classified(result_of, users):
    return result_of("forest_classifier").toPandas().merge(users, on="userId")


def _get_holdout_user_ids(df, **options) -> set[str]:
    return {
        row.userId
        for row in with_holdout(df, **options).where("split = 'test'").collect()
    }


@pytest.mark.parametrize("n", [0, 1, 5, 6, 1001])
def test_holdout_size_is_20_percent_rounded_up(spark, many_partitions, n):
    assert len(
        _get_holdout_user_ids(spark.range(n).selectExpr("string(id) AS userId"))
    ) == math.ceil(n / 5)


def test_holdout_depends_only_on_ids_and_seed(spark, request):
    df = spark.range(300).selectExpr("string(id) AS userId", "id % 2 AS inactive")
    holdout_ids = _get_holdout_user_ids(df)
    assert holdout_ids != _get_holdout_user_ids(df, seed=7)
    request.getfixturevalue("many_partitions")
    assert holdout_ids == _get_holdout_user_ids(
        df.selectExpr("userId", "1 AS inactive").repartition(5)
    )


def _assert_metrics_match_split(scored):
    for _, subset in scored.groupby("split"):
        residuals = subset.actual.astype(float) - subset.prediction
        assert subset.rmse.to_numpy() == pytest.approx(np.sqrt(np.mean(residuals**2)))
        assert subset.r2.to_numpy() == pytest.approx(
            textbook.r_squared(subset.actual, residuals)
        )


@pytest.mark.parametrize(
    ("job", "tolerance"), [("forest_regressor", 1.25), ("boosted_regressor", 1.5)]
)
def test_regressors_perform_within_tolerance_of_baselines(
    result_of, users, classified, job, tolerance
):
    scored = result_of(job).toPandas().merge(users, on="userId")
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert (
        len(scored) == len(users) and (scored.actual == scored.daysSinceLastBet).all()
    )
    assert set(test.userId) == set(classified[classified.split == "test"].userId)
    assert (scored.groupby(list(REGRESSOR_PREDICTORS)).prediction.nunique() == 1).all()
    _assert_metrics_match_split(scored)
    linear_residuals = textbook.ols_residuals(
        textbook.build_design_matrix(train, REGRESSOR_PREDICTORS), train.actual
    )
    assert train.r2.iloc[0] >= textbook.r_squared(train.actual, linear_residuals) - 0.02
    assert test.rmse.iloc[0] <= tolerance * np.sqrt(
        np.mean((test.actual - train.actual.mean()) ** 2)
    )


def test_classifier_auc_is_within_tolerance_of_logistic_baseline(classified):
    _assert_metrics_match_split(classified)
    assert (classified.prediction == (classified.probability > 0.5)).all()
    train = classified[classified.split == "train"]
    weights = textbook.logit(
        textbook.build_design_matrix(train, CLASSIFIER_PREDICTORS), train.actual
    )[0]
    for split, tolerance in {"train": 0.03, "test": 0.15}.items():
        subset = classified[classified.split == split]
        baseline_auc = textbook.auc(
            subset.actual,
            textbook.build_design_matrix(subset, CLASSIFIER_PREDICTORS) @ weights,
        )
        assert (
            textbook.auc(subset.actual, subset.probability) >= baseline_auc - tolerance
        )


def test_confusion_matrix_matches_forest_classifier_predictions(
    spark, data_dir, classified, many_partitions
):
    test = classified[classified.split == "test"]
    counts = Counter(zip(test.actual, test.prediction, strict=True))
    expected = [
        (actual, predicted, counts[actual, predicted])
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    assert_rows(prediction.churn_confusion_matrix(spark, data_dir), expected)


def test_class_report(spark):
    pairs = [(1, 1), (1, 1), (1, 0), (1, 0), (0, 0), (0, 1), (0, None)]
    matrix_df = evaluation.confusion_matrix(
        spark.createDataFrame(pairs, "actual int, prediction int")
    )
    expected = [
        ("0", 2, 3, 1, 1 / 3, 1 / 2, 2 / 5),
        ("1", 4, 3, 2, 2 / 3, 1 / 2, 4 / 7),
        ("accuracy", 6, 6, 3, 1 / 2, 1 / 2, 1 / 2),
        ("macro avg", 6, 6, 3, 1 / 2, 1 / 2, 17 / 35),
        ("weighted avg", 6, 6, 3, 5 / 9, 1 / 2, 18 / 35),
    ]
    assert_rows(evaluation.class_report(matrix_df), expected)


def test_class_report_is_all_zero_on_empty_input(spark, empty_dir):
    rows = prediction.churn_class_report(spark, empty_dir).collect()
    assert len(rows) == 5 and {row[1:] for row in rows} == {(0, 0, 0, 0.0, 0.0, 0.0)}


def _make_df_with_test_target(spark, test_target: str = "y"):
    df = spark.range(300).selectExpr(
        "string(id) AS userId",
        "IF(id % 7 = 0, 'test', 'train') AS split",
        "id % 10 AS signal",
        "id % 3 AS noise",
        "int(id % 10 > 5) AS y",
    )
    return df.selectExpr("* EXCEPT (y)", f"IF(split = 'test', {test_target}, y) AS y")


@pytest.mark.parametrize(
    "train", [trees.train_forest_regressor, trees.train_forest_classifier]
)
def test_forests_learn_synthetic_signal_without_test_label_leakage(spark, train):
    df = _make_df_with_test_target(spark)
    model = train(df, "y", ["noise", "signal"])
    assert model.importances()[0][0] == "signal"
    assert (
        evaluation.regression_errors(model.predict(df).where("split = 'test'"))
        .first()
        .rmse
        < 0.05
    )
    flipped_label_model = train(
        _make_df_with_test_target(spark, test_target="1 - y").repartition(3),
        "y",
        ["noise", "signal"],
    )
    assert_rows(flipped_label_model.predict(df), model.predict(df))


def test_each_boosted_tree_shrinks_residual_by_learning_rate(spark):
    df = spark.range(4).selectExpr(
        "string(id) AS userId", "id % 2 AS a", "id DIV 2 AS b"
    )
    df = df.selectExpr("*", "'train' AS split", "100 * a + 2 * b AS y")
    model = trees.train_boosted_regressor(df, "y", ["a", "b"], num_trees=3, depth=1)
    assert evaluation.regression_errors(
        model.predict(df)
    ).first().rmse == pytest.approx(0.7**2)


@pytest.mark.parametrize("label", [0, 1])
def test_classifier_handles_single_class(spark, label):
    df = _make_df_with_test_target(spark).selectExpr("* EXCEPT (y)", f"{label} AS y")
    scored_df = evaluation.with_split_errors(
        trees.train_forest_classifier(df, "y", ["signal"]).predict(df)
    )
    assert {row[3:] for row in scored_df.collect()} == {
        (float(label), label, 0.0, None)
    }


@pytest.mark.parametrize(
    "train",
    [
        trees.train_forest_regressor,
        trees.train_forest_classifier,
        trees.train_boosted_regressor,
    ],
)
def test_empty_training_set_yields_null_predictions(spark, train):
    df = _make_df_with_test_target(spark).where("split = 'test'")
    scored_df = evaluation.with_split_errors(train(df, "y", ["signal"]).predict(df))
    assert {row[-3:] for row in scored_df.collect()} == {(None, None, None)}


def test_feature_importances_rank_every_predictor(result_of):
    importances = result_of("forest_feature_importance").toPandas()
    predictors_by_model = {
        "forest_regressor": REGRESSOR_PREDICTORS,
        "forest_classifier": CLASSIFIER_PREDICTORS,
    }
    for name, predictors in predictors_by_model.items():
        ranked = importances[importances.model == name].sort_values("importance_rank")
        assert sorted(ranked.feature) == sorted(predictors)
        assert (
            ranked.importance.sum() == pytest.approx(1)
            and ranked.importance.is_monotonic_decreasing
        )


def test_segments_converge_to_local_optimum(result_of, users):
    segmented = (
        result_of("user_segments").toPandas().merge(users, on=["userId", "inactive"])
    )
    points = np.log1p(segmented[list(SEGMENT_COLUMNS)].to_numpy(float))
    sizes = np.bincount(segmented.segment)
    centroids = np.array(
        [points[segmented.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assert (
        len(segmented) == len(users) and len(sizes) == 5 and (np.diff(sizes) <= 0).all()
    )
    assert (distances.argmin(axis=1) == segmented.segment).all()
    assert segmented.distance.to_numpy() == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    df = spark.range(40).selectExpr("id", f"least(id, {distinct - 1}) AS bets")
    segments = [
        row.segment for row in segment_users(df, ["bets"]).orderBy("id").collect()
    ]
    assert set(segments) == set(range(min(distinct, 5))) and segments[-1] == 0
