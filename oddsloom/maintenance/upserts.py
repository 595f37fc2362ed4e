"""Upsert the latest exported market or comment records into their target table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.sources.keyed import KeyedTable


def with_previous(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add the target row with the same ``id`` as a ``previous`` struct, plus a ``change_type`` column.

    ``change_type`` is ``inserted``, ``updated`` or ``unchanged``, based on a null-safe comparison.
    """
    row_struct = f"struct({', '.join(target_df.columns)})"
    change_type = f"""CASE WHEN previous IS NULL THEN 'inserted'
                           WHEN previous <=> {row_struct} THEN 'unchanged'
                           ELSE 'updated' END"""
    return source_df.join(
        target_df.select("id", *named_columns(previous=row_struct)), "id", "left"
    ).select("*", *named_columns(change_type=change_type))


def get_changed_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the source rows that are new or differ from the target row with the same ``id``."""
    return (
        with_previous(source_df, target_df)
        .filter("change_type <> 'unchanged'")
        .select(*target_df.columns)
    )


def start_from(table: KeyedTable, initial_df: DataFrame) -> None:
    """Initialize ``table`` with ``initial_df``, unless an earlier run has already done so."""
    table.merge(initial_df, version=0)


def upsert(table: KeyedTable, source_df: DataFrame) -> None:
    """Merge new and changed rows into ``table``. ``source_df`` must have one row per ``id``."""
    table.merge(get_changed_rows(source_df, table.read(only=source_df.select("id"))))
