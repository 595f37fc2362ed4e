"""Simple linear regression of one count on another, with a confidence band."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsloom.functions.distributions import student_t_quantile
from oddsloom.functions.expressions import double, double_array_literal, named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.operators.moments import Moments, compute_moments
from oddsloom.sources.tables import create_small_df

register_pickle_by_value(__name__)

NUM_POINTS = 100
_BAND_SCHEMA = (
    "point_no int, x double, fitted double, band_low double, band_high double"
)


def _can_fit_trend(moments: Moments) -> bool:
    return moments.n >= 3 and moments.varies[0]


def _line(moments: Moments) -> tuple[float, float, np.ndarray]:
    """Return the slope, the intercept and an evenly spaced grid over the range of the predictor."""
    slope = moments.scatter[0, 1] / moments.scatter[0, 0]
    x_grid = np.linspace(moments.low[0], moments.high[0], NUM_POINTS)
    return slope, moments.mean[1] - slope * moments.mean[0], x_grid


def analytic_band(
    rows: DataFrame, x: str, y: str, confidence: float = 0.95
) -> DataFrame:
    """Return the least-squares line on an evenly spaced grid, with a confidence band assuming constant variance."""
    schema = f"{_BAND_SCHEMA}, slope double, intercept double"
    moments = compute_moments(rows, [x, y])
    if not _can_fit_trend(moments):
        return create_small_df(rows.sparkSession, [], schema)
    slope, intercept, x_grid = _line(moments)
    n, scatter = moments.n, moments.scatter
    variance = max(scatter[1, 1] - slope * scatter[0, 1], 0) / (n - 2)
    leverage = 1 / n + (x_grid - moments.mean[0]) ** 2 / scatter[0, 0]
    margins = student_t_quantile((1 + confidence) / 2, n - 2) * np.sqrt(
        variance * leverage
    )
    fitted = intercept + slope * x_grid
    band = zip(x_grid, fitted, fitted - margins, fitted + margins, strict=True)
    return create_small_df(
        rows.sparkSession,
        [(index, *point, slope, intercept) for index, point in enumerate(band)],
        schema,
    )


def bootstrap_band(
    rows: DataFrame,
    x: str,
    y: str,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Return the least-squares line on an evenly spaced grid, with a percentile bootstrap confidence band.

    Uses the Poisson bootstrap: each resample gives every row a Poisson(1) weight, so a group of k
    identical rows gets a Poisson(k) weight. All resamples are computed in one pass over the distinct rows.
    """
    moments = compute_moments(rows, [x, y])
    if not _can_fit_trend(moments):
        return create_small_df(rows.sparkSession, [], _BAND_SCHEMA)
    slope, intercept, x_grid = _line(moments)
    sum_cols = ("n", "sum_x", "sum_y", "sum_xx", "sum_xy")
    resample_fits = (
        rows.select(*named_columns(x=f"CAST({x} AS DOUBLE)", y=f"CAST({y} AS DOUBLE)"))
        .dropna()
        .groupBy("x", "y")
        .count()
        .mapInArrow(
            partial(_bootstrap_partition, resamples, seed),
            ", ".join(
                [
                    "resample bigint",
                    *(f"{name} double" for name in (*sum_cols, "low", "high")),
                ]
            ),
        )
        .groupBy("resample")
        .agg(
            *named_columns(
                {name: f"sum({name})" for name in sum_cols},
                varies="min(low) < max(high)",
            )
        )
        .filter("varies")
        .select(
            "*",
            *named_columns(
                slope="(n * sum_xy - sum_x * sum_y) / (n * sum_xx - sum_x * sum_x)"
            ),
        )
    )
    prediction_expr = "sum_y / n + slope * (x - sum_x / n)"
    return (
        resample_fits.selectExpr(
            "*", f"posexplode({double_array_literal(x_grid)}) AS (point_no, x)"
        )
        .groupBy("point_no", "x")
        .agg(
            *named_columns(
                fitted=f"{double(intercept)} + {double(slope)} * x",
                band_low=f"percentile({prediction_expr}, {double((1 - confidence) / 2)})",
                band_high=f"percentile({prediction_expr}, {double((1 + confidence) / 2)})",
            )
        )
    )


def _bootstrap_partition(
    resamples: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial aggregates for every resample.

    Each group's random weights are seeded by its values, so they do not depend on the partitioning.
    """
    sums = np.zeros((5, resamples))
    min_x = np.full(resamples, np.inf)
    max_x = np.full(resamples, -np.inf)
    for batch in batches:
        for x, y, count in zip(
            *(column.to_numpy() for column in batch.columns), strict=True
        ):
            rng = np.random.default_rng(
                [seed, *np.array([x, y]).view(np.uint64).tolist()]
            )
            weights = rng.poisson(count, resamples)
            sums += np.outer([1, x, y, x * x, x * y], weights)
            np.minimum(min_x, x, out=min_x, where=weights > 0)
            np.maximum(max_x, x, out=max_x, where=weights > 0)
    names = ["resample", "n", "sum_x", "sum_y", "sum_xx", "sum_xy", "low", "high"]
    yield pa.record_batch([np.arange(resamples), *sums, min_x, max_x], names=names)
