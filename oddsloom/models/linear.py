"""Ordinary least squares (OLS). Spark aggregates the rows into moments, which fully determine the fit."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from oddsloom.functions.distributions import (
    chi_squared_upper_tail,
    f_upper_tail,
    student_t_quantile,
    student_t_two_sided_p_value,
)
from oddsloom.functions.expressions import double, named_columns
from oddsloom.models.logistic import INTERCEPT
from oddsloom.operators.moments import Moments, compute_moments
from oddsloom.operators.running import with_preceding_aggregates
from oddsloom.sources.tables import create_small_df

# Variance fractions below this are treated as floating-point error.
_ZERO_TOLERANCE = 1e-12
# The variance inflation factor is not meaningful if a predictor's unexplained variance is below this.
_COLLINEARITY_TOLERANCE = 1e-9
_MIN_ROWS_FOR_OMNIBUS = 8

_DIAGNOSTIC_COLUMNS = (
    "r2",
    "adj_r2",
    "f_stat",
    "f_p_value",
    "log_likelihood",
    "aic",
    "bic",
    "condition_number",
    "resid_skew",
    "resid_kurtosis",
    "jarque_bera",
    "jarque_bera_p_value",
    "omnibus",
    "omnibus_p_value",
    "durbin_watson",
)


@dataclass(frozen=True)
class LinearFit:
    """An OLS fit, intercept first. ``gram`` is X'X for the design matrix including the intercept column."""

    coefficients: np.ndarray
    std_errors: np.ndarray
    gram: np.ndarray
    residual_squares: float
    total_squares: float
    dof: int

    @property
    def log_likelihood(self) -> float:
        """The Gaussian log-likelihood, with the mean squared residual as the variance."""
        n = self.dof + len(self.coefficients)
        return -n / 2 * (math.log(2 * math.pi * self.residual_squares / n) + 1)


def fit_least_squares(moments: Moments) -> LinearFit | None:
    """Regress the last column on the others. Return None for too few rows, collinearity or a perfect fit."""
    n = moments.n
    dof = moments.n - len(moments.columns)
    if (
        dof < 1
        or (np.linalg.eigvalsh(moments.correlation[:-1, :-1]) < _ZERO_TOLERANCE).any()
    ):
        return None
    scatter = moments.scatter[:-1, :-1]
    mean = moments.mean[:-1]
    scatter_inv = np.linalg.inv(scatter)
    slopes = scatter_inv @ moments.scatter[:-1, -1]
    total_ss = moments.scatter[-1, -1]
    residual_ss = total_ss - slopes @ moments.scatter[:-1, -1]
    if not moments.varies[-1] or residual_ss <= _ZERO_TOLERANCE * total_ss:
        return None
    variances = (
        residual_ss
        / dof
        * np.array([1 / n + mean @ scatter_inv @ mean, *np.diag(scatter_inv)])
    )
    design_mean = np.array([1, *mean])
    gram = n * np.outer(design_mean, design_mean) + np.pad(scatter, (1, 0))
    coefficients = np.array([moments.mean[-1] - slopes @ mean, *slopes])
    return LinearFit(coefficients, np.sqrt(variances), gram, residual_ss, total_ss, dof)


def coefficient_table(
    df: DataFrame, target: str, predictors: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Return each term's coefficient, standard error, t statistic, p-value and confidence interval."""
    fit = fit_least_squares(compute_moments(df, [*predictors, target]))

    def compute_term_stats(index: int) -> tuple:
        if fit is None:
            return (None,) * 6
        coef = fit.coefficients[index]
        std_err = fit.std_errors[index]
        t = coef / std_err
        margin = student_t_quantile((1 + confidence) / 2, fit.dof) * std_err
        return (
            coef,
            std_err,
            t,
            student_t_two_sided_p_value(t, fit.dof),
            coef - margin,
            coef + margin,
        )

    return create_small_df(
        df.sparkSession,
        [
            (term, *compute_term_stats(index))
            for index, term in enumerate([INTERCEPT, *predictors])
        ],
        "term string, coef double, std_err double, t double, p_value double,"
        " ci_low double, ci_high double",
    )


def diagnostics(
    df: DataFrame, target: str, predictors: Sequence[str], order_by: str
) -> DataFrame:
    """Return a single row of goodness-of-fit metrics and residual diagnostics.

    ``order_by`` is a unique column that orders the residuals for the Durbin-Watson statistic.
    """
    moments = compute_moments(df, [*predictors, target])
    metrics = {}
    if fit := fit_least_squares(moments):
        terms = zip(fit.coefficients, ["1", *predictors], strict=True)
        prediction_expr = " + ".join(f"{double(coef)} * {name}" for coef, name in terms)
        residuals = df.select(
            order_by, *named_columns(residual=f"{target} - ({prediction_expr})")
        )
        metrics = _fit_quality(fit, moments.n) | _residual_diagnostics(
            residuals, order_by, moments.n
        )
    return create_small_df(
        df.sparkSession,
        [(moments.n, *map(metrics.get, _DIAGNOSTIC_COLUMNS))],
        ", ".join(["n bigint", *(f"{name} double" for name in _DIAGNOSTIC_COLUMNS)]),
    )


def _fit_quality(fit: LinearFit, n: int) -> dict[str, float]:
    num_terms = len(fit.coefficients)
    unexplained_ratio = fit.residual_squares / fit.total_squares
    f_stat = (1 / unexplained_ratio - 1) * fit.dof / (num_terms - 1)
    log_likelihood = fit.log_likelihood
    return {
        "r2": 1 - unexplained_ratio,
        "adj_r2": 1 - unexplained_ratio * (n - 1) / fit.dof,
        "f_stat": f_stat,
        "f_p_value": f_upper_tail(f_stat, num_terms - 1, fit.dof),
        "log_likelihood": log_likelihood,
        "aic": 2 * num_terms - 2 * log_likelihood,
        "bic": num_terms * math.log(n) - 2 * log_likelihood,
        "condition_number": math.sqrt(np.linalg.cond(fit.gram)),
    }


def _residual_diagnostics(
    residuals: DataFrame, order_by: str, n: int
) -> dict[str, float]:
    # Equivalent to lag(): the maximum preceding (key, residual) struct is the previous row.
    lagged = with_preceding_aggregates(
        residuals, [], [order_by], maxima={"previous": f"struct({order_by}, residual)"}
    )
    skew, excess_kurtosis, durbin_watson = lagged.selectExpr(
        "skewness(residual)",
        "kurtosis(residual)",
        "sum(pow(residual - previous.residual, 2)) / sum(residual * residual)",
    ).first()
    jarque_bera = n / 6 * (skew**2 + excess_kurtosis**2 / 4)
    metrics = {
        "resid_skew": skew,
        "resid_kurtosis": excess_kurtosis + 3,
        "jarque_bera": jarque_bera,
        "jarque_bera_p_value": chi_squared_upper_tail(jarque_bera, 2),
        "durbin_watson": durbin_watson,
    }
    if n >= _MIN_ROWS_FOR_OMNIBUS:
        statistic = omnibus(skew, excess_kurtosis + 3, n)
        metrics |= {
            "omnibus": statistic,
            "omnibus_p_value": chi_squared_upper_tail(statistic, 2),
        }
    return metrics


def omnibus(skew: float, kurtosis: float, n: int) -> float:
    """Return D'Agostino's K-squared statistic, which is chi-squared with 2 degrees of freedom under normality."""
    return _skew_z_score(skew, n) ** 2 + _kurtosis_z_score(kurtosis, n) ** 2


def _skew_z_score(skew: float, n: int) -> float:
    """Convert sample skewness to a z-score, following D'Agostino (1970)."""
    standardized = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
    beta2 /= (n - 2) * (n + 5) * (n + 7) * (n + 9)
    w_squared = math.sqrt(2 * (beta2 - 1)) - 1
    transformed = math.asinh(standardized * math.sqrt((w_squared - 1) / 2))
    return transformed / math.sqrt(math.log(w_squared) / 2)


def _kurtosis_z_score(kurtosis: float, n: int) -> float:
    """Convert sample kurtosis to a z-score, following Anscombe and Glynn (1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    cube_root = math.cbrt(
        (1 - 2 / shape) / (1 + standardized * math.sqrt(2 / (shape - 4)))
    )
    return (1 - 2 / (9 * shape) - cube_root) / math.sqrt(2 / (9 * shape))


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the sample covariance and Pearson correlation for each pair of columns."""
    moments = compute_moments(df, sorted(columns))
    correlation = moments.correlation

    def compute_pair_stats(a: int, b: int) -> tuple:
        return (
            moments.columns[a],
            moments.columns[b],
            moments.n,
            moments.scatter[a, b] / (moments.n - 1) if moments.n > 1 else None,
            correlation[a, b] if moments.varies[a] and moments.varies[b] else None,
        )

    return create_small_df(
        df.sparkSession,
        [compute_pair_stats(a, b) for a, b in combinations(range(len(columns)), 2)],
        "feature_a string, feature_b string, n bigint, covariance double, correlation double",
    )


def variance_inflation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``r2`` against the other columns and its variance inflation factor, ``1 / (1 - r2)``."""
    moments = compute_moments(df, columns)
    correlation = moments.correlation

    def compute_r2_and_vif(index: int) -> tuple:
        if moments.n <= len(columns) or not moments.varies[index]:
            return None, None
        other_indices = [other for other in range(len(columns)) if other != index]
        cross_corr = correlation[other_indices, index]
        other_corr_inv = np.linalg.pinv(
            correlation[np.ix_(other_indices, other_indices)], _ZERO_TOLERANCE, True
        )
        r2 = float(np.clip(cross_corr @ other_corr_inv @ cross_corr, 0, 1))
        return r2, None if r2 > 1 - _COLLINEARITY_TOLERANCE else 1 / (1 - r2)

    return create_small_df(
        df.sparkSession,
        [(name, *compute_r2_and_vif(index)) for index, name in enumerate(columns)],
        "feature string, r2 double, vif double",
    )
