"""Exact ranks and quantiles for columns of any cardinality.

Spark's built-in ``percentile`` keeps all distinct values of a group in one buffer. That is safe for
counts and gaps, since non-negative integers that sum to N have at most sqrt(2N) distinct positive
values, so the library uses it for those. It does not scale to monetary amounts or timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import double, named_columns
from oddsloom.operators.running import with_preceding_aggregates


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, **aggregates: str
) -> DataFrame:
    """Return one row per group and distinct non-null value of ``value_col``, with any extra ``aggregates``.

    ``num_equal``, ``num_below`` and ``num_values`` count the group's rows with this value, with a
    smaller value and with any non-null value.

    Rows are shuffled by ``value_col``. If it is a floating-point sum, materialise it first: a retried
    task may round it differently and send the row to another partition.
    """
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*named_columns(num_equal="count(*)", **aggregates))
    )
    return with_preceding_aggregates(
        counts,
        keys,
        [value_col],
        sums={"num_below": "num_equal"},
        totals={"num_values": "num_equal"},
    )


def quantile_of_ranks(value_col: str, probability: float) -> str:
    """Return a SQL aggregate over :func:`value_ranks` for the linearly interpolated quantile of ``value_col``."""
    position = f"(num_values - 1) * {double(probability)}"
    low = f"max(IF(num_below <= floor({position}), {value_col}, NULL))"
    high = f"max(IF(num_below <= ceil({position}), {value_col}, NULL))"
    return f"({low} + ({high} - {low}) * max({position} - floor({position})))"
