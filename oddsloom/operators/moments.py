"""Means and covariances of several columns, computed in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares. ``scatter`` holds the sums of centred cross-products."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the columns with at least two distinct values."""
        return self.low < self.high

    def of(self, columns: Sequence[str]) -> Moments:
        """Return the moments of a subset of the columns."""
        indices = [self.columns.index(name) for name in columns]
        column_stats = self.mean[indices], self.low[indices], self.high[indices]
        return Moments(
            tuple(columns),
            self.n,
            *column_stats,
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, with 0 for every entry that involves a constant column."""
        scale = np.where(self.varies, np.sqrt(np.diag(self.scatter)), np.inf)
        return np.clip(self.scatter / np.outer(scale, scale), -1, 1)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, dropping rows where any of them is null or NaN."""

    def to_double_array(aggregates: Sequence[str]) -> str:
        return f"array({', '.join(f'coalesce(CAST({sql} AS DOUBLE), 0D)' for sql in aggregates)})"

    pairs = combinations_with_replacement(columns, 2)
    n, mean, low, high, covariances = (
        df.dropna(subset=list(columns))
        .selectExpr(
            "count(*)",
            *(
                to_double_array([f"{agg_func}({name})" for name in columns])
                for agg_func in ("avg", "min", "max")
            ),
            to_double_array([f"covar_pop({a}, {b})" for a, b in pairs]),
        )
        .first()
    )
    scatter = n * symmetric_matrix(covariances, len(columns))
    return Moments(
        tuple(columns), n, np.array(mean), np.array(low), np.array(high), scatter
    )


def symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
