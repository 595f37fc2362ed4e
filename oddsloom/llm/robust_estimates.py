"""Minimum covariance determinant (MCD) estimation for any number of groups, in pure Spark SQL.

See Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance determinant estimator"
(1999). A concentration step (C-step) refits on the half of a group closest to the current estimate,
which can only lower the determinant. C-steps run to convergence from two deterministic initial estimates.
The fit with the lower determinant is selected, and one reweighting step refits on all of its inliers.

Variances are regularized as in Boudt, Rousseeuw, Vanduffel and Verdonck, "The minimum regularized
covariance determinant estimator" (2020): each is inflated by a small fraction that bounds the condition number
of the correlation matrix while preserving the correlations. Only columns with ties, such as mostly-zero counts,
also rely on a configured spread. Their closest half has zero variance, so any other value would be infinitely far.

Each step is one join and one partial aggregation over all points. Estimates are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from oddsloom.functions.distributions import (
    chi_squared_quantile,
    chi_squared_upper_tail,
)
from oddsloom.functions.expressions import double, double_array_literal, named_columns
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import PRECEDING_ROWS_FRAME, over_clause
from oddsloom.sources.scratch import materialize, working_tables

# Convergence threshold on the decrease in log determinant, which the added variances bound from below.
_TOLERANCE = 0.02
# Points are aggregated into log-scale distance buckets (shells), this many per doubling, to avoid sorting a group.
_SHELLS_PER_DOUBLING = 16
_REWEIGHTING_QUANTILE = 0.975
# Approximate upper bound on the condition number of an estimate's correlation matrix.
_MAX_CONDITION = 50
# Number of quantile intervals. Ties are measured as the fraction of intervals with zero width.
_QUANTILE_STEPS = 20
# Minimum fraction of the configured spread to add, so that rounding errors cannot dominate.
_MIN_FRACTION = 0.01
_FIT_KEYS = ("group", "start")


class RobustEstimator:
    """Estimates the robust location and covariance of the columns in ``spreads``.

    A column's spread is a fallback scale for variation hidden by ties. It applies in full once half a group is tied.
    """

    def __init__(self, spreads: Mapping[str, float]) -> None:
        if min(spreads.values()) <= 0:
            raise ValueError("every spread must be positive")
        self._columns = list(spreads)
        self._spreads = list(spreads.values())
        self._size = len(spreads)
        self._pairs = list(combinations_with_replacement(range(self._size), 2))
        self._moments = {
            "mass": "1D",
            **{f"sum_{i}": name for i, name in enumerate(self._columns)},
            **{
                f"sum_{i}_{j}": f"{self._columns[i]} * {self._columns[j]}"
                for i, j in self._pairs
            },
        }

    @property
    def squared_distance(self) -> str:
        """SQL expression for the squared Mahalanobis distance, using the row's ``centre`` and ``precision``."""
        deviations = [f"({name} - centre[{i}])" for i, name in enumerate(self._columns)]
        terms = (
            f"{1 if i == j else 2} * precision[{i * self._size + j}] * {deviations[i]} * {deviations[j]}"
            for i, j in self._pairs
        )
        return f"abs({' + '.join(terms)})"

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate the ``centre`` and the row-major ``covariance`` and ``precision`` of each non-null ``group``."""
        with working_tables(points.sparkSession) as store:
            points = store(points)
            marginals = store(self._margins(points))
            fits = store(self._starts(points, marginals))
            while not fits.filter("moving").isEmpty():
                updated_fits = self._concentrated(
                    points, fits.filter("moving"), marginals
                )
                fits = store(
                    fits.filter("NOT moving")
                    .unionByName(updated_fits)
                    .hint("rebalance", "group")
                )
            best_fits = fits.groupBy("group").agg(
                *named_columns(fit="min(struct(log_det, start, centre, precision))")
            )
            cutoff = chi_squared_quantile(_REWEIGHTING_QUANTILE, self._size)
            inliers = join_dimension(
                points, best_fits.select("group", "fit.*"), "group"
            ).filter(f"{self.squared_distance} <= {double(cutoff)}")
            reweighted = self._estimated(
                self._summed(inliers, "group"), _REWEIGHTING_QUANTILE, marginals
            )
            return materialize(
                reweighted.select("group", "centre", "covariance", "precision")
            )

    def blend(self, parts: DataFrame, key: str) -> DataFrame:
        """Compute the ``centre`` and ``precision`` per ``key`` of a mixture of fitted ``parts`` weighted by ``share``."""
        moments = {
            "mass": "1D",
            **{f"sum_{i}": f"centre[{i}]" for i in range(self._size)},
            **{
                f"sum_{i}_{j}": f"covariance[{i * self._size + j}] + centre[{i}] * centre[{j}]"
                for i, j in self._pairs
            },
        }
        sums = parts.groupBy(key).agg(
            *named_columns(
                {name: f"sum(share * ({sql}))" for name, sql in moments.items()}
            )
        )
        unregularized = sums.select(
            "*", *named_columns(added=f"array_repeat(0D, {self._size})")
        )
        return self._solved(unregularized).select(key, "centre", "precision")

    def _margins(self, points: DataFrame) -> DataFrame:
        """Compute per-column ``medians``, IQR-based ``variances`` and the variance ``added`` to account for ties."""
        steps = _QUANTILE_STEPS
        probabilities = double_array_literal(step / steps for step in range(steps + 1))
        quantiles = ", ".join(
            f"approx_percentile({name}, {probabilities})" for name in self._columns
        )
        variances = f"transform(q, x -> pow((x[{3 * steps // 4}] - x[{steps // 4}]) / 1.349, 2))"
        tie_fraction = f"({steps + 1} - size(array_distinct(x))) / {steps}"
        fallback_scale = f"{double_array_literal(self._spreads)}[i] * least(1D, greatest(2 * {tie_fraction}, {double(_MIN_FRACTION)}))"
        return (
            points.groupBy("group")
            .agg(*named_columns(q=f"array({quantiles})"))
            .select(
                "*",
                *named_columns(
                    medians=f"transform(q, x -> x[{steps // 2}])", variances=variances
                ),
            )
            .select(
                "*",
                *named_columns(
                    added=f"transform(q, (x, i) -> pow({fallback_scale}, 2))"
                ),
            )
            .drop("q")
        )

    def _starts(self, points: DataFrame, marginals: DataFrame) -> DataFrame:
        """Build the two initial estimates: sample mean and covariance, and medians with IQR-based variances."""
        classical = self._estimated(self._summed(points, "group"), 1.0, marginals)
        diagonal = (
            f"1 / (variances[{i}] + added[{i}])" if i == j else "0D"
            for i, j in product(range(self._size), repeat=2)
        )
        robust = marginals.select(
            "group",
            *named_columns(centre="medians", precision=f"array({', '.join(diagonal)})"),
        )
        classical_start, robust_start = (
            fits.select(
                "group",
                "centre",
                "precision",
                *named_columns(
                    start=str(start_id), log_det="double('inf')", moving="true"
                ),
            )
            for start_id, fits in enumerate((classical, robust))
        )
        return classical_start.unionByName(robust_start)

    def _concentrated(
        self, points: DataFrame, fits: DataFrame, marginals: DataFrame
    ) -> DataFrame:
        """Run one C-step. The distance bucket at the boundary of the closest half gets a fractional weight."""
        bucket = f"floor({_SHELLS_PER_DOUBLING} * log2({self.squared_distance} + 1e-9))"
        bucketed = join_dimension(points, fits, "group").select(
            *_FIT_KEYS, *self._columns, *named_columns(before="log_det", shell=bucket)
        )
        subset_size = (
            f"floor((sum(mass) {over_clause(_FIT_KEYS)} + {self._size} + 1) / 2)"
        )
        preceding_count = f"coalesce(sum(mass) {over_clause(_FIT_KEYS, ['shell'], PRECEDING_ROWS_FRAME)}, 0)"
        subset_sums = (
            self._summed(bucketed, *_FIT_KEYS, "before", "shell")
            .select(
                "*",
                *named_columns(
                    part=f"greatest(0D, least(1D, ({subset_size} - {preceding_count}) / mass))"
                ),
            )
            .groupBy(*_FIT_KEYS, "before")
            .agg(
                *named_columns({name: f"sum(part * {name})" for name in self._moments})
            )
        )
        return self._estimated(subset_sums, 0.5, marginals).select(
            *_FIT_KEYS,
            "centre",
            "precision",
            "log_det",
            *named_columns(moving=f"log_det < before - {_TOLERANCE}"),
        )

    def _summed(self, points: DataFrame, *keys: str) -> DataFrame:
        return points.groupBy(*keys).agg(
            *named_columns({name: f"sum({sql})" for name, sql in self._moments.items()})
        )

    def _estimated(
        self, sums: DataFrame, support_fraction: float, marginals: DataFrame
    ) -> DataFrame:
        """Estimate from moment sums over the closest ``support_fraction`` of points, with a Gaussian consistency factor."""
        dim = self._size
        consistency_factor = (
            support_fraction
            / (
                1
                - chi_squared_upper_tail(
                    chi_squared_quantile(support_fraction, dim), dim + 2
                )
            )
            if support_fraction < 1
            else 1
        )
        ridge = dim / (_MAX_CONDITION - 1)
        return self._solved(
            join_dimension(sums, marginals.select("group", "added"), "group"),
            consistency_factor,
            ridge,
        )

    def _solved(
        self, sums: DataFrame, consistency_factor: float = 1.0, ridge: float = 0.0
    ) -> DataFrame:
        """Add ``centre`` and ``covariance``, then derive ``precision`` and ``log_det`` by Gauss-Jordan elimination."""
        dim = self._size
        means = [f"sum_{i} / mass" for i in range(dim)]
        covariances = (
            f"{double(consistency_factor)} * (sum_{min(i, j)}_{max(i, j)} / mass - {means[i]} * {means[j]})"
            + (f" * {double(1 + ridge)} + added[{i}]" if i == j else "")
            for i, j in product(range(dim), repeat=2)
        )
        pivot = f"m.precision[k * {dim + 1}]"
        inverse = f"""aggregate(
            sequence(0, {dim - 1}),
            struct(covariance AS precision, 0D AS log_det),
            (m, k) -> struct(
                transform(m.precision, (cell, n) -> CASE
                    WHEN n = k * {dim + 1} THEN 1 / cell
                    WHEN n div {dim} = k THEN cell / {pivot}
                    WHEN n % {dim} = k THEN -cell / {pivot}
                    ELSE cell - m.precision[n - n % {dim} + k] * m.precision[k * {dim} + n % {dim}] / {pivot}
                END) AS precision,
                m.log_det + ln({pivot}) AS log_det))"""
        moments = named_columns(
            centre=f"array({', '.join(means)})",
            covariance=f"array({', '.join(covariances)})",
        )
        return sums.select("*", *moments).selectExpr("*", f"inline(array({inverse}))")
