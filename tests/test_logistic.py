from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from oddsloom.activity.examples import EXAMPLE_FEATURES
from oddsloom.models.evaluation import probability_scores
from oddsloom.models.formulas import CLASSIFIER_PREDICTORS, LOGIT_MODELS
from oddsloom.models.logistic import LogitModel, fit_logit, fit_logits
from oddsloom.models.store import load_logit, save_logit
from oddsloom.plans import activity_sql, churn_sql, regression, topics_sql
from tests import textbook
from tests.support import assert_rows, query

JOB_NAMES = [
    "logit_coefficients",
    "logit_fit_stats",
    "logit_cross_validation",
    "logit_roc_curve",
    "holdout_split",
    "risk_calibration",
    "extended_logit",
    "history_inactivity_model",
]


@pytest.fixture(scope="module")
def users(data_dir):
    return query(data_dir, f"{churn_sql.MODEL_FRAME} ORDER BY userId").to_pandas()


def _fit_reference_model(users, predictors):
    return textbook.logit(
        textbook.build_design_matrix(users, predictors), users.inactive
    )


def _nan_to_none(values) -> list[float | None]:
    return [None if math.isnan(value) else float(value) for value in values]


def test_two_by_two_table_matches_closed_form(spark):
    rows = (
        [(0, 0)] * 6
        + [(0, 1)] * 2
        + [(1, 0)] * 3
        + [(1, 1)] * 9
        + [(None, 1), (1, None)]
    )
    fit = fit_logit(spark.createDataFrame(rows, "x int, y int"), "y", ["x"])
    assert (fit.n, fit.positives) == (20, 11)
    assert fit.coefficients == pytest.approx([math.log(2 / 6), math.log(9)])
    assert fit.std_errors[1] == pytest.approx(math.sqrt(1 / 6 + 1 / 2 + 1 / 3 + 1 / 9))


def test_fit_matches_mllib(spark):
    df = spark.range(400).selectExpr(
        "id % 17 AS a", "sqrt(id) AS b", "int(id * 7919 % 23 < id % 17) AS label"
    )
    estimator = GeneralizedLinearRegression(family="binomial", tol=1e-12)
    model = estimator.fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    )
    fit = fit_logit(df, "label", ["a", "b"])
    assert fit.coefficients == pytest.approx([model.intercept, *model.coefficients])
    assert np.roll(fit.std_errors, -1) == pytest.approx(
        model.summary.coefficientStandardErrors
    )


def test_converges_only_when_mle_is_unique_and_finite(spark):
    df = spark.range(200).selectExpr(
        "int(id >= 100) AS y",
        "id AS separating",
        "id % 7 AS noise",
        "2 * (id % 7) + 1 AS collinear",
        "5 AS constant",
        "0 AS zero",
        "int(id = 150) AS rare",
        "IF(id = 100, 99, id) AS touching",
        "IF(id = 100, 98, id) AS overlapping",
        "IF(id = 199, 1e7, id % 5 + id / 50) AS long_tailed",
    )
    expected = {
        LogitModel(("noise",)): True,
        LogitModel(("overlapping",)): True,
        LogitModel(("long_tailed",)): True,
        LogitModel(("separating",)): False,
        LogitModel(("touching",)): False,
        LogitModel(("noise", "rare")): False,
        LogitModel(("noise", "collinear")): False,
        LogitModel(("constant",)): False,
        LogitModel(("zero",)): False,
        LogitModel(("noise",), rows="y = 1"): False,
        LogitModel(("noise",), rows="false"): False,
    }
    fits = fit_logits(df, "y", list(expected))
    assert {
        model: fit.converged for model, fit in zip(expected, fits, strict=True)
    } == expected


def test_model_save_load_round_trip(spark, tmp_path):
    df = spark.range(50).selectExpr("id % 5 AS x", "id AS whole", "int(id > 20) AS y")
    for predictor in ("x", "whole"):
        fit = fit_logit(df, "y", [predictor])
        save_logit(spark, fit, str(tmp_path / "model"))
        assert load_logit(spark, str(tmp_path / "model")) == fit


def test_auc_counts_ties_as_half_and_requires_both_classes(spark, many_partitions):
    scored = [
        ("a", 0.0, 1),
        ("a", 0.0, 0),
        ("a", 800.0, 1),
        ("a", -800.0, 0),
        ("b", 0.0, 1),
    ]
    metrics_df = probability_scores(
        spark.createDataFrame(scored, "k string, log_odds double, actual int"), ["k"]
    )
    assert_rows(
        metrics_df,
        [("a", math.log(2) / 2, 0.125, 0.875), ("b", math.log(2), 0.25, None)],
    )


def test_coefficients_match_reference_for_all_models(result_of, users):
    expected = []
    for model_id, predictors in LOGIT_MODELS.items():
        coefficients, std_errors, log_likelihood = _fit_reference_model(
            users, predictors
        )
        for term, coef, std_err in zip(
            ["Intercept", *predictors], coefficients, std_errors, strict=True
        ):
            z = coef / std_err
            margin = 1.959963984540054 * std_err
            statistics = (
                coef,
                std_err,
                z,
                math.erfc(abs(z) / math.sqrt(2)),
                coef - margin,
                coef + margin,
            )
            expected.append(
                (
                    model_id,
                    term,
                    *_nan_to_none(statistics),
                    not math.isnan(log_likelihood),
                )
            )
    assert expected[0][-1] and not expected[-1][-1]
    assert_rows(result_of("logit_coefficients"), expected, tolerance=1e-7)


def test_fit_statistics_match_reference_for_all_models(result_of, users):
    n = len(users)
    ll_null = _fit_reference_model(users, [])[2]
    expected = []
    for model_id, predictors in LOGIT_MODELS.items():
        dof = len(predictors)
        ll_model = _fit_reference_model(users, predictors)[2]
        statistics = (
            ll_model,
            ll_null,
            1 - ll_model / ll_null,
            textbook.chi_squared_p_value(2 * (ll_model - ll_null), dof),
        )
        fit_values = (
            (*[None] * 4, False)
            if math.isnan(ll_model)
            else (*_nan_to_none(statistics), True)
        )
        expected.append((model_id, n, dof, n - dof - 1, *fit_values))
    assert_rows(result_of("logit_fit_stats"), expected)


def test_cross_validation_matches_reference(result_of, users):
    rows = result_of("logit_cross_validation").collect()
    assert len({(row.model, row.fold) for row in rows}) == len(rows) == 45
    for row in rows:
        test_mask = np.arange(len(users)) % 5 == row.fold
        predictors = LOGIT_MODELS[row.model]
        test = users[test_mask]
        weights = _fit_reference_model(users[~test_mask], predictors)[0]
        p = textbook.expit(
            (textbook.build_design_matrix(test, predictors) * weights).sum(axis=1)
        )
        log_loss = -np.log(np.where(test.inactive == 1, p, 1 - p)).mean()
        expected = (
            len(test),
            log_loss,
            np.mean((p - test.inactive) ** 2),
            textbook.auc(test.inactive, p),
        )
        assert row[2:] == pytest.approx(_nan_to_none(expected), abs=1e-9)


def test_risk_scores_cover_all_active_users(spark, data_dir, users, tmp_path):
    active = query(
        data_dir, f"{churn_sql.CHURN_FEATURES} WHERE daysSinceLastBet < 30"
    ).to_pandas()
    weights = _fit_reference_model(users, CLASSIFIER_PREDICTORS)[0]
    risks = textbook.expit(
        textbook.build_design_matrix(active, CLASSIFIER_PREDICTORS) @ weights
    )
    regression.churn_risk_scores(spark, data_dir, str(tmp_path))
    scores_df = spark.read.parquet(str(tmp_path / "risk_scores.parquet"))
    assert_rows(
        scores_df,
        zip(
            active.userId,
            active.daysSinceLastBet.tolist(),
            _nan_to_none(risks),
            strict=True,
        ),
    )


def test_roc_curve_matches_reference(result_of, users):
    weights = _fit_reference_model(users, CLASSIFIER_PREDICTORS)[0]
    risks = textbook.expit(
        textbook.build_design_matrix(users, CLASSIFIER_PREDICTORS) @ weights
    )
    inactive = users.inactive.to_numpy() == 1
    expected = []
    for cutoff in range(101):
        flagged = risks >= cutoff / 100
        tp, fp, fn, tn = (
            int((f & i).sum())
            for f in (flagged, ~flagged)
            for i in (inactive, ~inactive)
        )
        rates = (
            tp / (tp + fn),
            fp / (fp + tn),
            tp / max(tp + fp, 1),
            2 * tp / (2 * tp + fp + fn),
        )
        expected.append((cutoff, tp, fp, fn, tn, *rates))
    assert_rows(result_of("logit_roc_curve"), expected)


def test_calibration_on_holdout_users(result_of, users):
    split_users = users.merge(
        result_of("holdout_split").toPandas(), on=["userId", "inactive"]
    )
    train = split_users[split_users.split == "train"]
    test = split_users[split_users.split == "test"]
    assert (len(split_users), len(test)) == (len(users), math.ceil(len(users) / 5))
    weights = _fit_reference_model(train, CLASSIFIER_PREDICTORS)[0]
    test = test.assign(
        risk=textbook.expit(
            textbook.build_design_matrix(test, CLASSIFIER_PREDICTORS) @ weights
        )
    )
    expected = []
    for risk_bin, group in test.groupby((test.risk * 10).astype(int)):
        std_err = math.sqrt((group.risk * (1 - group.risk)).sum()) / len(group)
        expected.append(
            (
                risk_bin,
                len(group),
                float(group.risk.mean()),
                float(group.inactive.mean()),
                std_err,
            )
        )
    assert_rows(result_of("risk_calibration"), expected)


def test_extended_model_matches_reference(result_of, data_dir):
    cohort = query(
        data_dir,
        f"""WITH {churn_sql.STAGE_CTES}, {churn_sql.REALISED_PROFIT_CTES}
        SELECT inactive, bettingDaysLast30Days AS betting_days, ln(1 + numBetsLast30Days) AS log_bets,
               coalesce(sign(profit) * ln(1 + abs(profit)), 0) AS log_profit, tag_entropy,
               ln(1 + coalesce(num_open, 0)) AS log_open, ln(1 + num_cancelled) AS log_cancelled,
               ln(1 + num_against) AS log_against
        FROM cohort LEFT JOIN realised USING (userId)
        JOIN ({topics_sql.TOPIC_DIVERSITY}) USING (userId)
        LEFT JOIN ({topics_sql.PREFERRED_TOPIC_SUPPLY}) USING (userId)
        JOIN ({churn_sql.MARKET_OUTCOME_FEATURES}) USING (userId)""",
    ).to_pandas()
    coef, std_err, _ = _fit_reference_model(cohort, cohort.columns[1:])
    expected = zip(
        ["Intercept", *cohort.columns[1:]],
        _nan_to_none(coef),
        _nan_to_none(std_err),
        strict=True,
    )
    actual_df = result_of("extended_logit")
    assert_rows(actual_df.select("term", "coef", "std_err"), expected, tolerance=1e-7)


def test_history_model_scores_only_out_of_time_examples(result_of, data_dir):
    examples = query(data_dir, activity_sql.HISTORY_EXAMPLES).to_pandas()
    examples[list(EXAMPLE_FEATURES)] = np.log1p(examples[list(EXAMPLE_FEATURES)])
    train = examples[examples.bet_date < date(2024, 3, 1)].dropna(subset="inactive")
    test = examples[examples.bet_date >= date(2024, 4, 1)]
    p = textbook.expit(
        textbook.build_design_matrix(test, EXAMPLE_FEATURES)
        @ _fit_reference_model(train, EXAMPLE_FEATURES)[0]
    )
    labels = [None if math.isnan(label) else int(label) for label in test.inactive]
    expected = zip(test.userId, test.bet_date, labels, _nan_to_none(p), strict=True)
    assert_rows(result_of("history_inactivity_model"), expected)


def test_no_model_converges_on_empty_input(spark, empty_dir):
    assert not any(
        row.converged
        for row in regression.logit_coefficients(spark, empty_dir).collect()
    )
    assert regression.logit_roc_curve(spark, empty_dir).isEmpty()
    folds = regression.logit_cross_validation(spark, empty_dir).collect()
    assert len(folds) == 45 and {row[2:] for row in folds} == {(0, None, None, None)}
