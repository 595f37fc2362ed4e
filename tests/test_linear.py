from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from oddsloom.functions import distributions
from oddsloom.models import linear, trend
from oddsloom.models.formulas import LINEAR_PREDICTORS, REGRESSOR_PREDICTORS
from oddsloom.plans import churn_sql
from tests import textbook
from tests.support import DAY, assert_rows, query

JOB_NAMES = [
    "ols_coefficients",
    "ols_diagnostics",
    "predictor_collinearity",
    "bets_trend_line",
    "trend_band_bootstrap",
    "last_bet_chi_squared",
]


@pytest.fixture(scope="module")
def users(data_dir):
    sql = f"WITH {churn_sql.STAGE_CTES} FROM frame JOIN anchors USING (userId) ORDER BY userId"
    return query(data_dir, sql).to_pandas()


def test_distributions_match_reference_values(spark):
    assert distributions.student_t_quantile(0.975, 1) == pytest.approx(
        12.706204736, abs=1e-8
    )
    assert distributions.student_t_quantile(0.975, 10) == pytest.approx(
        2.228138852, abs=1e-8
    )
    assert distributions.student_t_quantile(0.975, 10**9) == pytest.approx(
        1.959963987, abs=1e-6
    )
    assert distributions.student_t_two_sided_p_value(2.228138852, 10) == pytest.approx(
        0.05
    )
    assert distributions.student_t_two_sided_p_value(0.0, 10) == 1
    assert distributions.chi_squared_upper_tail(7.814727903, 3) == pytest.approx(0.05)
    assert distributions.f_upper_tail(3.098391212, 3, 20) == pytest.approx(0.05)


def test_ols_coefficients_match_reference(result_of, users):
    x = textbook.build_design_matrix(users, LINEAR_PREDICTORS)
    y = users.daysSinceLastBet
    dof = len(users) - 4
    coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(x.T @ x))
        * np.sum(textbook.ols_residuals(x, y) ** 2)
        / dof
    )
    rows = result_of("ols_coefficients").collect()
    assert [row.term for row in rows] == ["Intercept", *LINEAR_PREDICTORS]
    for row, coef, std_err in zip(rows, coefficients, std_errors, strict=True):
        expected = (
            coef,
            std_err,
            coef / std_err,
            textbook.t_two_sided_p_value(coef / std_err, dof),
        )
        assert row[1:5] == pytest.approx(expected, abs=1e-9)
        assert (row.ci_low + row.ci_high) / 2 == pytest.approx(coef)
        assert textbook.t_two_sided_p_value(
            (row.ci_high - coef) / std_err, dof
        ) == pytest.approx(0.05, abs=1e-10)


def test_ols_diagnostics_match_reference(result_of, users):
    x = textbook.build_design_matrix(users, LINEAR_PREDICTORS)
    y = users.daysSinceLastBet
    n = len(users)
    residuals = textbook.ols_residuals(x, y)
    variance = np.mean(residuals**2)
    r2 = textbook.r_squared(y, residuals)
    log_likelihood = np.sum(
        -(residuals**2) / (2 * variance) - np.log(2 * np.pi * variance) / 2
    )
    skew = np.mean(residuals**3) / variance**1.5
    kurtosis = np.mean(residuals**4) / variance**2
    jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    expected = {
        "n": n,
        "r2": r2,
        "adj_r2": 1 - (1 - r2) * (n - 1) / (n - 4),
        "f_stat": r2 / 3 / ((1 - r2) / (n - 4)),
        "log_likelihood": log_likelihood,
        "aic": 8 - 2 * log_likelihood,
        "bic": 4 * math.log(n) - 2 * log_likelihood,
        "condition_number": np.linalg.cond(x),
        "resid_skew": skew,
        "resid_kurtosis": kurtosis,
        "jarque_bera": jarque_bera,
        "jarque_bera_p_value": math.exp(-jarque_bera / 2),
        "durbin_watson": np.sum(np.diff(residuals) ** 2) / np.sum(residuals**2),
    }
    actual = result_of("ols_diagnostics").first()
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected, rel=1e-9
    )
    assert actual.omnibus_p_value == pytest.approx(math.exp(-actual.omnibus / 2))


def test_omnibus_statistic_is_chi_squared_for_normal_samples():
    samples = np.random.default_rng(1).normal(size=(20_000, 60))
    centred = samples - samples.mean(axis=1, keepdims=True)
    skews, kurtoses = (
        (centred**k).mean(axis=1) / centred.std(axis=1) ** k for k in (3, 4)
    )
    statistics = np.array(
        [linear.omnibus(s, k, 60) for s, k in zip(skews, kurtoses, strict=True)]
    )
    assert statistics.mean() == pytest.approx(2, abs=0.05)
    assert np.mean(statistics > 4.605) == pytest.approx(0.1, abs=0.01)


@pytest.mark.parametrize(
    ("size", "a", "b", "y"),
    [
        (3, "id", "id * id", "id % 2"),
        (30, "id", "3 * id + 1", "id % 4"),
        (30, "id", "7", "id % 4"),
        (30, "id", "id % 3", "2 * id - id % 3"),
        (30, "id", "id % 3", "5"),
    ],
    ids=[
        "too few rows",
        "collinear",
        "constant predictor",
        "perfect fit",
        "constant target",
    ],
)
def test_degenerate_fits_return_null_statistics(spark, size, a, b, y):
    df = spark.range(size).selectExpr("id", f"{a} AS a", f"{b} AS b", f"{y} AS y")
    assert {
        row[1:] for row in linear.coefficient_table(df, "y", ["a", "b"]).collect()
    } == {(None,) * 6}
    assert linear.diagnostics(df, "y", ["a", "b"], "id").first() == (size, *[None] * 15)


def test_variance_inflation_matches_reference(result_of, users):
    expected = []
    for name in REGRESSOR_PREDICTORS:
        x_others = textbook.build_design_matrix(
            users, [other for other in REGRESSOR_PREDICTORS if other != name]
        )
        r2 = float(
            textbook.r_squared(
                users[name], textbook.ols_residuals(x_others, users[name])
            )
        )
        expected.append((name, r2, 1 / (1 - r2)))
    assert_rows(result_of("predictor_collinearity"), expected)


def test_constant_and_collinear_columns_do_not_change_other_vifs(spark):
    df = spark.range(40).selectExpr(
        "id AS a", "2 * id AS twice", "1 AS same", "id + id % 9 AS b"
    )
    baseline_row = linear.variance_inflation(df, ["a", "b"]).collect()[1]
    expected = [
        ("a", 1.0, None),
        ("twice", 1.0, None),
        ("same", None, None),
        baseline_row,
    ]
    assert_rows(linear.variance_inflation(df, df.columns), expected)


def test_trend_line_and_confidence_band_match_reference(result_of, users):
    band = result_of("bets_trend_line").toPandas()
    x = users.numBetsLast7Days
    y = users.numBetsLast30Days
    n = len(users)
    (slope, intercept), covariance = np.polyfit(x, y, 1, cov=True)
    points = np.column_stack([np.linspace(x.min(), x.max(), 100), np.ones(100)])
    assert list(band.point_no) == list(
        range(100)
    ) and band.x.to_numpy() == pytest.approx(points[:, 0])
    assert band.fitted.to_numpy() == pytest.approx(points @ [slope, intercept])
    assert (band.band_low + band.band_high).to_numpy() == pytest.approx(
        2 * band.fitted.to_numpy()
    )
    t_values = (band.band_high - band.fitted) / np.sqrt(
        np.diag(points @ covariance @ points.T)
    )
    assert [
        textbook.t_two_sided_p_value(t, n - 2) for t in t_values[::33]
    ] == pytest.approx([0.05] * 4)


def test_bootstrap_band_matches_numpy_resampling(result_of, users):
    band = result_of("trend_band_bootstrap").toPandas().sort_values("point_no")
    x = users.numBetsLast7Days.to_numpy()
    y = users.numBetsLast30Days.to_numpy()
    resample_indices = np.random.default_rng(0).integers(len(x), size=(5000, len(x)))
    fitted_lines = np.array(
        [np.polyval(np.polyfit(x[idx], y[idx], 1), band.x) for idx in resample_indices]
    )
    bounds = np.quantile(fitted_lines, [0.005, 0.06, 0.94, 0.995], axis=0)
    assert band.fitted.to_numpy() == pytest.approx(
        np.polyval(np.polyfit(x, y, 1), band.x)
    )
    assert band.band_low.between(bounds[0], bounds[1]).all()
    assert band.band_high.between(bounds[2], bounds[3]).all()


def test_bootstrap_band_is_independent_of_partitioning(spark, request):
    df = spark.range(6).selectExpr("id DIV 4 AS x", "id * id AS y")
    expected = trend.bootstrap_band(df, "x", "y").toArrow()
    request.getfixturevalue("many_partitions")
    assert_rows(trend.bootstrap_band(df.repartition(3), "x", "y"), expected)


@pytest.mark.parametrize("band", [trend.analytic_band, trend.bootstrap_band])
def test_trend_band_is_empty_for_too_few_rows_or_constant_predictor(spark, band):
    assert band(spark.range(2).selectExpr("id AS x", "id AS y"), "x", "y").isEmpty()
    assert band(spark.range(9).selectExpr("4 AS x", "id AS y"), "x", "y").isEmpty()


def test_last_bet_chi_squared_matches_reference(result_of, users):
    anchor_dates = pd.to_datetime(users.anchor // DAY, unit="D")
    expected = []
    for factor, groups in {
        "date": anchor_dates,
        "weekday": anchor_dates.dt.dayofweek,
    }.items():
        observed = pd.crosstab(groups, users.inactive).to_numpy()
        expected_counts = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(
            users
        )
        chi2 = float(((observed - expected_counts) ** 2 / expected_counts).sum())
        dof = len(observed) - 1
        p_value = textbook.chi_squared_p_value(chi2, dof)
        cramers_v = math.sqrt(chi2 / len(users))
        expected.append(
            (factor, len(users), len(observed), chi2, dof, p_value, cramers_v)
        )
    assert_rows(result_of("last_bet_chi_squared"), expected)
