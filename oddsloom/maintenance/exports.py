"""Ingest and deduplicate daily exports. Records are ordered by shard and line number; higher means more recent."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.json_values import string_member
from oddsloom.ingest.loading import quarantine_path, split_by_verdict
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import over_clause
from oddsloom.session import run_concurrently
from oddsloom.sources.scratch import materialize

POSITION_COLUMNS = ("shard", "line_id")

# The bet id is not a column of the bets table, but is needed to distinguish redelivered bets from new ones.
BET_ID_EXPR = f"{string_member('record', 'id')} AS id"


def ingest_export(lines: DataFrame, kind: str, out_dir: str) -> DataFrame:
    """Return an export's valid rows, typed and with their position columns, and quarantine the rest.

    The quarantine is partitioned by shard, so reprocessing a shard overwrites only that partition.
    """
    extra_columns = (
        [*POSITION_COLUMNS, BET_ID_EXPR] if kind == "bets" else POSITION_COLUMNS
    )
    with split_by_verdict(lines, kind, *extra_columns) as (valid_df, rejected_df):
        write_quarantine = partial(
            replace_partitions, rejected_df, quarantine_path(out_dir, kind), ["shard"]
        )
        return run_concurrently(
            lines.sparkSession, partial(materialize, valid_df), write_quarantine
        )[0]


def replace_partitions(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.hint("rebalance", *columns).write.partitionBy(*columns)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def _deduplicate_by_id(rows: DataFrame, sort_order: str) -> DataFrame:
    # Spark applies the rank limit map-side first, so a heavily duplicated id is not shuffled in full.
    row_number_expr = f"row_number() {over_clause(['id'], [f'{name} {sort_order}' for name in POSITION_COLUMNS])}"
    return (
        rows.filter("id IS NOT NULL")
        .select("*", *named_columns(place=row_number_expr))
        .filter("place = 1")
        .drop("place")
    )


def get_earliest_records(rows: DataFrame) -> DataFrame:
    """Return the earliest record for each non-null id."""
    return _deduplicate_by_id(rows, "ASC")


def get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the latest record for each non-null id, without the position columns."""
    return _deduplicate_by_id(rows, "DESC").drop(*POSITION_COLUMNS)


def filter_new_records(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the ``rows`` whose id is not in the much larger ``existing_df``.

    Semi-joining the existing ids against ``rows`` first lets Spark scan them without shuffling them.
    """
    matched_ids = join_dimension(
        existing_df.select("id"), rows.select("id").distinct(), "id", how="left_semi"
    )
    return join_dimension(rows, matched_ids, "id", how="left_anti")
