"""Unpenalised logistic regression with standard errors, for many models at once.

MLlib's generalised linear model scans the data separately for each formula, and silently returns
huge coefficients when the classes are separated. Here all models share one grouped aggregation per
Newton iteration, over one row per distinct combination of predictors, and a model without a unique
finite maximum likelihood estimate (MLE) is reported as not converged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from oddsloom.functions.distributions import (
    chi_squared_upper_tail,
    normal_quantile,
    normal_two_sided_p_value,
)
from oddsloom.functions.expressions import double, double_array_literal, named_columns
from oddsloom.operators.moments import symmetric_matrix
from oddsloom.sources.scratch import cached, materialize
from oddsloom.sources.tables import create_small_df

NumberedModels = Mapping[int, tuple[str, ...]]

INTERCEPT = "Intercept"
COEFFICIENT_COLUMNS = (
    "term string, coef double, std_err double, z double, p_value double,"
    " ci_low double, ci_high double, converged boolean"
)
FIT_COLUMNS = (
    "n bigint, df_model bigint, df_resid bigint, log_likelihood double,"
    " null_log_likelihood double, pseudo_r2 double, llr_p_value double, converged boolean"
)

_MAX_STEPS = 100
# Convergence tolerance on the L2 norm of a step's change in log-odds across all rows.
_SETTLED = 1e-7
# Relative magnitudes below this are treated as zero.
_NEGLIGIBLE = 1e-12
# A predictor's relative information falls below this only if all rows where it is non-zero are perfectly predicted.
_VANISHED = _NEGLIGIBLE**2


class ConvergenceError(ArithmeticError):
    """Raised when the solver neither converges nor detects that no unique finite MLE exists."""


@dataclass(frozen=True)
class LogitModel:
    """A model specification: its predictor columns and a SQL predicate selecting the training rows."""

    predictors: tuple[str, ...]
    rows: str = "true"


@dataclass(frozen=True)
class LogitFit:
    """A fitted model, with the intercept first. The estimates are None if there is no unique finite MLE."""

    predictors: tuple[str, ...]
    n: int = 0
    positives: int = 0
    coefficients: tuple[float, ...] | None = None
    std_errors: tuple[float, ...] | None = None
    log_likelihood: float | None = None

    @property
    def converged(self) -> bool:
        """Whether the fit produced coefficient estimates."""
        return self.coefficients is not None

    @property
    def log_odds(self) -> str:
        """SQL expression for the predicted log-odds, in terms of the predictor columns."""
        if self.coefficients is None:
            return double(None)
        terms = zip(self.coefficients, ("1", *self.predictors), strict=True)
        return f"({' + '.join(f'{double(coef)} * {name}' for coef, name in terms)})"

    @property
    def probability(self) -> str:
        """SQL expression for the predicted probability of the positive class."""
        return sigmoid(self.log_odds)

    def coefficient_rows(self, confidence: float = 0.95) -> Iterator[tuple]:
        """Yield one row of :data:`COEFFICIENT_COLUMNS` per term, with its Wald test and confidence interval."""
        critical_value = normal_quantile((1 + confidence) / 2)
        for index, term in enumerate((INTERCEPT, *self.predictors)):
            if not self.converged:
                yield term, *[None] * 6, False
                continue
            coef = self.coefficients[index]
            std_err = self.std_errors[index]
            z = coef / std_err
            margin = critical_value * std_err
            yield term, coef, std_err, z, normal_two_sided_p_value(
                z
            ), coef - margin, coef + margin, True

    def fit_row(self) -> tuple:
        """Return a row of :data:`FIT_COLUMNS` comparing this fit with the intercept-only model."""
        num_predictors = len(self.predictors)
        counts = self.n, num_predictors, self.n - num_predictors - 1
        if not self.converged:
            return *counts, *[None] * 4, False
        null_ll = sum(
            k * math.log(k / self.n) for k in (self.positives, self.n - self.positives)
        )
        model_ll = max(self.log_likelihood, null_ll)
        p_value = chi_squared_upper_tail(2 * (model_ll - null_ll), num_predictors)
        return *counts, model_ll, null_ll, 1 - model_ll / null_ll, p_value, True


def sigmoid(log_odds: str) -> str:
    """Return a SQL expression that converts log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def neg_log_sigmoid(log_odds: str) -> str:
    """Return a SQL expression for ``-log(sigmoid(log_odds))`` that avoids overflow and rounding to 0."""
    return f"(greatest(-({log_odds}), 0D) + log1p(exp(-abs({log_odds}))))"


def fit_logit(rows: DataFrame, label: str, predictors: Sequence[str]) -> LogitFit:
    """Fit a single logistic regression of the 0/1 column ``label``."""
    return fit_logits(rows, label, [LogitModel(tuple(predictors))])[0]


def fit_logits(
    rows: DataFrame, label: str, models: Sequence[LogitModel]
) -> list[LogitFit]:
    """Fit ``models`` of the 0/1 column ``label``. Each model drops rows with nulls in the columns it uses."""
    width = 1 + max(len(model.predictors) for model in models)
    solvers = [_NewtonSolver(model.predictors) for model in models]
    with cached(
        materialize(_aggregate_weighted_rows(rows, label, models, width))
    ) as weighted_df:
        for _ in range(_MAX_STEPS):
            sums_by_model = {
                row.model: row
                for row in _compute_derivatives(weighted_df, solvers, width).collect()
            }
            for model_id, solver in enumerate(solvers):
                if not solver.result:
                    solver.advance(sums_by_model.get(model_id), width)
            if all(solver.result for solver in solvers):
                return [solver.result for solver in solvers]
    unconverged = [solver.predictors for solver in solvers if not solver.result]
    raise ConvergenceError(
        f"{_MAX_STEPS} Newton steps did not settle the models of {unconverged}"
    )


def fit_numbered_logits(
    rows: DataFrame, label: str, models: NumberedModels
) -> dict[int, LogitFit]:
    """Fit each model on all rows and return the fits keyed by model number."""
    fits = fit_logits(
        rows, label, [LogitModel(predictors) for predictors in models.values()]
    )
    return dict(zip(models, fits, strict=True))


def coefficient_table(spark: SparkSession, fits: Mapping[int, LogitFit]) -> DataFrame:
    """Return one row per model and term, with its coefficient, Wald test and confidence interval."""
    records = [
        (model_id, *row)
        for model_id, fit in fits.items()
        for row in fit.coefficient_rows()
    ]
    return create_small_df(spark, records, f"model int, {COEFFICIENT_COLUMNS}")


def fit_summary_table(spark: SparkSession, fits: Mapping[int, LogitFit]) -> DataFrame:
    """Return one row per model, with its log-likelihood, McFadden's R-squared and likelihood-ratio test."""
    records = [(model_id, *fit.fit_row()) for model_id, fit in fits.items()]
    return create_small_df(spark, records, f"model int, {FIT_COLUMNS}")


def _aggregate_weighted_rows(
    rows: DataFrame, label: str, models: Sequence[LogitModel], width: int
) -> DataFrame:
    """Return each model's distinct rows with their count as ``weight``, zero-padded to ``width`` terms.

    ``x0`` is +1 for label 1 and -1 for label 0, and the predictors are multiplied by the same sign,
    so the dot product of a row and the coefficients is the log-odds of that row's observed label.
    """
    predictor_cols = sorted({name for model in models for name in model.predictors})
    subset_flags = {
        sql: f"_in_subset_{n}"
        for n, sql in enumerate(sorted({model.rows for model in models}))
    }
    distinct_rows = rows.groupBy(
        label,
        *predictor_cols,
        *named_columns({flag: sql for sql, flag in subset_flags.items()}),
    ).count()

    sign = f"(2D * {label} - 1)"
    columns = ["model", *(f"x{j}" for j in range(width))]
    stack_args = []
    for model_id, model in enumerate(models):
        signed_terms = [sign, *(f"{sign} * {name}" for name in model.predictors)]
        stack_args += [
            f"IF({subset_flags[model.rows]}, {model_id}, NULL)",
            *signed_terms,
            *["0D"] * (width - len(signed_terms)),
        ]
    stack_expr = (
        f"stack({len(models)}, {', '.join(stack_args)}) AS ({', '.join(columns)})"
    )
    return (
        distinct_rows.selectExpr(stack_expr, "count")
        .dropna()
        .groupBy(*columns)
        .agg(*named_columns(weight="sum(count)"))
    )


def _compute_derivatives(
    weighted_df: DataFrame, solvers: Sequence[_NewtonSolver], width: int
) -> DataFrame:
    """Compute each model's log-likelihood, gradient and Fisher information at its current coefficients."""

    def lookup_by_model(vectors: Sequence[np.ndarray]) -> str:
        padded = (
            double_array_literal(np.pad(vector, (0, width - len(vector))))
            for vector in vectors
        )
        return f"array({', '.join(padded)})[model]"

    def dot_with_row(vector: str) -> str:
        return " + ".join(f"{vector}[{j}] * x{j}" for j in range(width))

    pairs = combinations_with_replacement(range(width), 2)
    return (
        weighted_df.selectExpr(
            "*",
            f"{lookup_by_model([solver.point for solver in solvers])} AS point",
            f"{lookup_by_model([solver.step for solver in solvers])} AS step",
        )
        .selectExpr(
            "*", f"{dot_with_row('point')} AS margin", f"{dot_with_row('step')} AS gain"
        )
        .selectExpr(
            "*",
            "weight / (1 + exp(margin)) AS slope",
            "weight / (2 + 2 * cosh(margin)) AS curvature",
        )
        .groupBy("model")
        .agg(
            *named_columns(
                n="sum(weight)",
                positives="sum(IF(x0 > 0, weight, 0))",
                log_likelihood=f"-sum(weight * {neg_log_sigmoid('margin')})",
                gradient=f"array({', '.join(f'sum(slope * x{j})' for j in range(width))})",
                information=f"array({', '.join(f'sum(curvature * x{i} * x{j})' for i, j in pairs)})",
                least_margin="min(margin)",
                least_gain="min(gain)",
                greatest_gain="max(gain)",
            )
        )
    )


class _NewtonSolver:
    """Newton-Raphson solver for one model. ``result`` is set when it terminates."""

    def __init__(self, predictors: tuple[str, ...]) -> None:
        self.predictors = predictors
        self.point = np.zeros(len(predictors) + 1)
        self.step = np.zeros_like(self.point)
        self.result: LogitFit | None = None
        self._counts = (0, 0)
        self._best = -math.inf
        self._gram: np.ndarray | None = None

    def without_maximum(self) -> LogitFit:
        """Return a fit without estimates, for empty input, collinear predictors or separated classes."""
        return LogitFit(self.predictors, *self._counts)

    def advance(self, sums: Row | None, width: int) -> None:
        """Run one iteration from the aggregates at the current coefficients, setting ``result`` if done."""
        if sums is None:
            self.result = self.without_maximum()
            return
        self._counts = sums.n, sums.positives
        if sums.log_likelihood < self._best * (1 + 1e-9):
            self.step = self.step / 2
            self.point = self.point - self.step
            return

        num_terms = len(self.point)
        information = symmetric_matrix(sums.information, width)[:num_terms, :num_terms]
        if self._gram is None:
            # The coefficients start at zero, where the information matrix is X'X / 4.
            self._gram = 4 * information
        covariance = _invert_information(information)
        is_degenerate = (np.diag(information) < _VANISHED * np.diag(self._gram)).any()
        if covariance is None or is_degenerate or _has_separation(sums):
            self.result = self.without_maximum()
            return
        self._best = sums.log_likelihood
        self.step = covariance @ sums.gradient[:num_terms]
        self.point = self.point + self.step
        if self.step @ self._gram @ self.step < _SETTLED**2:
            estimates = tuple(self.point.tolist()), tuple(
                np.sqrt(np.diag(covariance)).tolist()
            )
            self.result = LogitFit(
                self.predictors, *self._counts, *estimates, sums.log_likelihood
            )


def _invert_information(information: np.ndarray) -> np.ndarray | None:
    """Invert the information matrix, or return None if collinearity or divergence makes it singular."""
    scale = np.sqrt(np.diag(information))
    if not scale.all():
        return None
    scale_matrix = np.outer(scale, scale)
    if np.linalg.eigvalsh(information / scale_matrix)[0] < _NEGLIGIBLE:
        return None
    return np.linalg.inv(information / scale_matrix) / scale_matrix


def _has_separation(sums: Row) -> bool:
    """Return whether the coefficients or the last step separate the classes, completely or quasi-completely.

    A separating direction increases the margin of some rows and decreases none.
    """
    no_margin_decreased = sums.least_gain >= -_NEGLIGIBLE * sums.greatest_gain
    return sums.least_margin > 0 or (sums.greatest_gain > 0 and no_margin_decreased)
