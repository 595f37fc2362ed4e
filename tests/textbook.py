"""In-memory NumPy reference implementations of the library's statistics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def build_design_matrix(users: pd.DataFrame, predictors) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(users)), users[list(predictors)].to_numpy(float)]
    )


def expit(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _nnls_residual(matrix: np.ndarray, target: np.ndarray) -> float:
    """Return the residual norm of non-negative least squares, using the Lawson-Hanson algorithm."""
    weights = np.zeros(matrix.shape[1])
    while (neg_gradient := matrix.T @ (target - matrix @ weights)).max() > 1e-7:
        passive_set = (weights > 0) | (np.arange(len(weights)) == neg_gradient.argmax())
        while True:
            candidate = np.zeros_like(weights)
            candidate[passive_set] = np.linalg.lstsq(
                matrix[:, passive_set], target, rcond=None
            )[0]
            if not (is_negative := candidate < 0).any():
                break
            weights += (
                weights[is_negative] / (weights - candidate)[is_negative]
            ).min() * (candidate - weights)
            passive_set &= weights > 1e-12
        weights = candidate
    return np.linalg.norm(target - matrix @ weights)


def has_finite_mle(x: np.ndarray, y: np.ndarray) -> bool:
    """Check for a full-rank design matrix and no separation (positive weights on all rows balance the two classes)."""
    signed_rows = np.unique(x * (2 * y - 1)[:, None], axis=0)
    is_full_rank = (
        len(signed_rows) > 0 and np.linalg.matrix_rank(signed_rows) == x.shape[1]
    )
    return (
        is_full_rank and _nnls_residual(signed_rows.T, -signed_rows.sum(axis=0)) < 1e-5
    )


def logit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Return logit coefficients, standard errors and log-likelihood; all NaN if no unique finite MLE exists."""
    y = np.asarray(y, float)
    if not has_finite_mle(x, y):
        return np.full(x.shape[1], np.nan), np.full(x.shape[1], np.nan), np.nan
    coefficients = np.zeros(x.shape[1])
    for _ in range(40):
        p = expit(x @ coefficients)
        fisher_information = x.T @ (x * (p * (1 - p))[:, None])
        coefficients += np.linalg.solve(fisher_information, x.T @ (y - p))
    log_likelihood = np.log(np.where(y == 1, p, 1 - p)).sum()
    return (
        coefficients,
        np.sqrt(np.diag(np.linalg.inv(fisher_information))),
        log_likelihood,
    )


def pseudo_r_squared(x: np.ndarray, y: np.ndarray) -> float | None:
    ratio = logit(x, y)[2] / logit(x[:, :1], y)[2]
    return None if math.isnan(ratio) else 1 - ratio


def ols_residuals(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    y = np.asarray(y, float)
    return y - x @ np.linalg.lstsq(x, y, rcond=None)[0]


def r_squared(actual, residuals) -> float:
    return 1 - np.mean(np.square(residuals)) / np.var(np.asarray(actual, float))


def auc(actual, scores) -> float:
    actual = np.asarray(actual)
    scores = np.asarray(scores)
    score_diffs = scores[actual == 1][:, None] - scores[actual == 0][None, :]
    return float(np.mean((np.sign(score_diffs) + 1) / 2))


def _integrate(density, low: float, high: float) -> float:
    points, weights = np.polynomial.legendre.leggauss(400)
    return (
        (high - low)
        / 2
        * float(weights @ density((high - low) / 2 * points + (high + low) / 2))
    )


def t_two_sided_p_value(t: float, dof: int) -> float:
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * _integrate(
        lambda v: scale * (1 + v * v / dof) ** (-(dof + 1) / 2), 0, abs(t)
    )


def chi_squared_p_value(statistic: float, dof: int) -> float:
    log_scale = (1 - dof / 2) * math.log(2) - math.lgamma(dof / 2)
    return 1 - _integrate(
        lambda v: np.exp(log_scale + (dof - 1) * np.log(v) - v * v / 2),
        0,
        statistic**0.5,
    )
