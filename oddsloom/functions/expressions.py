"""Helpers for building columns from Spark SQL expression strings.

The library uses SQL strings because Spark parses each one in a single JVM call, whereas Column
operators make several calls per expression node. On wide tables this saves seconds per job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Return an aliased column for each ``name="SQL expression"``, in the order given."""
    return [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {**(expressions or {}), **named_exprs}.items()
    ]


def double(value: float | None) -> str:
    """Format ``value`` as a DOUBLE literal without losing precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"{float(value)!r}D"


def double_array_literal(values: Iterable[float]) -> str:
    """Format ``values`` as an ARRAY<DOUBLE> literal."""
    return f"array({', '.join(map(double, values))})"


def string_literals(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated string literals. They are not escaped, so pass constants, never data."""
    return ", ".join(f"'{value}'" for value in values)


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, where division by zero gives 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def with_pushdown_barrier(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add an expensive column that downstream filters can reference without recomputing it.

    Catalyst inlines a projected expression into every filter that references it, but it does not
    push those filters through a generator.
    """
    return df.selectExpr("*", f"explode(array({sql})) AS `{name}`")
