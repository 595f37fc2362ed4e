from __future__ import annotations

import math

import numpy as np
import pytest

from oddsloom.models import logistic
from oddsloom.models.formulas import CLASSIFIER_PREDICTORS, REGRESSOR_PREDICTORS
from oddsloom.models.layout import repartition_deterministically
from oddsloom.plans import churn_sql, prediction, regression
from tests import textbook
from tests.support import query


@pytest.fixture(scope="module")
def users(sample_dir):
    return query(sample_dir, churn_sql.MODEL_FRAME).to_pandas()


def test_log_likelihood_matches_reference_for_every_predictor_subset(
    spark, sample_dir, users
):
    results = regression.predictor_selection(spark, sample_dir).toPandas()
    n = len(users)
    assert len(results.drop_duplicates(["family", "predictors"])) == 512
    for row in results.itertuples():
        x = textbook.build_design_matrix(
            users, row.predictors.split("+") if row.predictors else []
        )
        if row.family == "logit":
            log_likelihood = textbook.logit(x, users.inactive)[2]
        else:
            mse = np.mean(textbook.ols_residuals(x, users.daysSinceLastBet) ** 2)
            log_likelihood = -n / 2 * (math.log(2 * math.pi * mse) + 1)
        k = x.shape[1]
        expected = (
            log_likelihood,
            2 * k - 2 * log_likelihood,
            k * math.log(n) - 2 * log_likelihood,
        )
        assert (row.log_likelihood, row.aic, row.bic) == pytest.approx(
            expected, abs=1e-5, nan_ok=True
        )
    expected_gaps = results.bic - results.groupby("family").bic.transform("min")
    assert results.bic_gap.to_numpy() == pytest.approx(
        expected_gaps.to_numpy(), nan_ok=True
    )


def test_deeper_forests_reduce_training_error_and_validation_selects_depth(
    spark, sample_dir, users
):
    scored = (
        prediction.forest_depth_selection(spark, sample_dir)
        .toPandas()
        .merge(users, on="userId")
    )
    assert len(scored) == 8 * len(users)
    training = (
        scored[scored.split != "test"].drop_duplicates("userId").sort_values("userId")
    )
    assert list(training.split == "validation") == [
        i % 5 == 0 for i in range(len(training))
    ]
    predictors_by_model = {
        "forest_regressor": REGRESSOR_PREDICTORS,
        "forest_classifier": CLASSIFIER_PREDICTORS,
    }
    for model_name, predictors in predictors_by_model.items():
        model_df = scored[scored.model == model_name]
        squared_errors = ((model_df.actual - model_df.prediction) ** 2).groupby(
            [model_df.split, model_df.max_depth]
        )
        assert model_df.rmse.to_numpy() == pytest.approx(
            squared_errors.transform("mean").to_numpy() ** 0.5
        )
        mse = squared_errors.mean()
        assert mse["fit"][3] > mse["fit"][6] > mse["fit"][12]
        assert set(model_df[model_df.chosen].max_depth) == {mse["validation"].idxmin()}
        deep = model_df[(model_df.split == "fit") & (model_df.max_depth == 30)]
        max_r2 = textbook.r_squared(
            deep.actual,
            deep.actual - deep.groupby(list(predictors)).actual.transform("mean"),
        )
        assert (
            textbook.r_squared(deep.actual, deep.actual - deep.prediction)
            >= 0.8 * max_r2
        )


def test_logit_job_fits_custom_predictors(spark, sample_dir, users):
    actual = regression.logit_coefficients(
        spark, sample_dir, predictors=["numMarkets30Days"]
    ).toPandas()
    expected = textbook.logit(
        textbook.build_design_matrix(users, ["numMarkets30Days"]), users.inactive
    )[0]
    assert list(actual.term) == ["Intercept", "numMarkets30Days"] and list(
        actual.coef
    ) == pytest.approx(expected)


def test_fit_logit_raises_when_max_newton_steps_exceeded(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 2)
    with pytest.raises(logistic.ConvergenceError):
        logistic.fit_logit(
            spark.range(20).selectExpr("int(id % 4 = 0) AS y", "id AS x"), "y", ["x"]
        )


def test_partition_count_follows_max_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr("oddsloom.models.layout.MAX_ROWS_PER_TASK", 50)
    df, row_count = repartition_deterministically(spark.range(1000), "id")
    assert (
        row_count == 1000
        and df.selectExpr("spark_partition_id()").distinct().count() == 20
    )
