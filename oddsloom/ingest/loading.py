"""Load raw lines into typed tables. Every line is written to either the table or its quarantine."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsloom.functions.expressions import named_columns
from oddsloom.ingest.records import (
    NOT_TRADABLE,
    ExtraColumn,
    select_quarantined,
    get_record_type,
    validate_lines,
)
from oddsloom.session import run_concurrently
from oddsloom.sources.json_array import Dump, checked, split_elements
from oddsloom.sources.ndjson import (
    LINE_POSITION_COLUMNS,
    read_ndjson_with_positions,
    with_line_numbers,
)
from oddsloom.sources.scratch import cached
from oddsloom.sources.stages import StageCheckpoints
from oddsloom.sources.tables import RECORD_KINDS, Tables, write_table

_IS_REJECTED = f"reason <> '{NOT_TRADABLE}'"


class RejectedLinesError(ValueError):
    """Raised when a strict load rejects one or more lines."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for a load. ``strict`` fails on any rejected line and leaves the existing table unchanged.

    ``integer_money`` truncates monetary values toward zero and stores them as 64-bit integers. ``extra`` lists
    additional columns to load, such as a bet's ``isRedemption``.
    """

    strict: bool = False
    integer_money: bool = False
    extra: tuple[ExtraColumn, ...] = ()

    def schema_of(self, kind: str) -> StructType:
        """Return the table schema for a record kind."""
        return get_record_type(kind, self.integer_money, self.extra).schema


DEFAULT_OPTIONS = LoadOptions()


def quarantine_path(out_dir: str, kind: str) -> str:
    """Return the path of the quarantine table for a record kind."""
    return f"{out_dir}/quarantine/{kind}"


@contextmanager
def split_by_verdict(
    lines: DataFrame, kind: str, *extra: str, options: LoadOptions = DEFAULT_OPTIONS
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the accepted rows and quarantined lines, parsing ``lines`` only once within the ``with`` block.

    ``extra`` holds SQL for additional columns on accepted rows, over the input and its parsed ``record``.
    The raw text of accepted lines is dropped before the result is cached for both outputs.
    """
    validated_df = validate_lines(lines, kind, options.integer_money, options.extra)
    accepted_cols = ", ".join([*extra, *options.schema_of(kind).names])
    quarantine_cols = ", ".join(select_quarantined(validated_df, kind).columns)
    routed_df = validated_df.select(
        *named_columns(
            good=f"IF(reason IS NULL, struct({accepted_cols}), NULL)",
            bad=f"IF(reason IS NULL, NULL, struct({quarantine_cols}))",
        )
    )
    with cached(routed_df):
        yield routed_df.filter("bad IS NULL").select("good.*"), routed_df.filter(
            "good IS NULL"
        ).select("bad.*")


def load_lines(
    lines: DataFrame,
    kind: str,
    out_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    check_left_out: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Overwrite the table and quarantine for ``kind`` in ``out_dir`` and return the written table.

    ``check_left_out`` is applied to the quarantined lines before they are written, and may fail the load.
    """
    with split_by_verdict(lines, kind, options=options) as (
        accepted_df,
        quarantined_df,
    ):
        return _store(
            accepted_df, check_left_out(quarantined_df), kind, out_dir, options
        )


def load_files(
    spark: SparkSession,
    paths: Sequence[str],
    kind: str,
    out_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the NDJSON files at or under ``paths``, reading them once.

    The quarantine records each line's ``source_file`` and ``line_no``, so that it can be located and fixed.
    """
    lines = read_ndjson_with_positions(spark, *paths)
    with split_by_verdict(lines, kind, *LINE_POSITION_COLUMNS, options=options) as (
        accepted_df,
        quarantined_df,
    ):
        positions_df = accepted_df.select(*LINE_POSITION_COLUMNS).unionByName(
            quarantined_df.select(*LINE_POSITION_COLUMNS)
        )
        return _store(
            accepted_df,
            with_line_numbers(quarantined_df, positions_df),
            kind,
            out_dir,
            options,
        )


def _store(
    accepted_df: DataFrame,
    quarantined_df: DataFrame,
    kind: str,
    out_dir: str,
    options: LoadOptions,
) -> DataFrame:
    quarantine_dir = quarantine_path(out_dir, kind)
    quarantine_table = write_table(quarantined_df, quarantine_dir)
    if options.strict and (
        num_rejected := quarantine_table.filter(_IS_REJECTED).count()
    ):
        raise RejectedLinesError(
            f"{num_rejected} lines of {kind} were rejected; see {quarantine_dir}"
        )
    return write_table(
        accepted_df,
        Tables(accepted_df.sparkSession, out_dir).path(kind),
        options.schema_of(kind),
    )


def load_dump(
    dump: Dump,
    out_dir: str,
    kinds: Sequence[str] = RECORD_KINDS,
    options: LoadOptions = DEFAULT_OPTIONS,
    stages: StageCheckpoints | None = None,
) -> Tables:
    """Load the ``kinds`` of a dump concurrently. If ``stages`` is given, completed tables are reused."""
    tables = Tables(dump.segments.sparkSession, out_dir)

    def load_kind(kind: str) -> None:
        # Accepted elements are valid JSON, so checking only the quarantined ones validates the whole file.
        elements_df = split_elements(dump.of_kind(kind)).drop("kind", "first_element")
        load_lines(elements_df, kind, out_dir, options, check_left_out=checked)

    jobs = [partial(load_kind, kind) for kind in kinds]
    if stages:
        jobs = [
            partial(stages.run, tables.path(k), job)
            for k, job in zip(kinds, jobs, strict=True)
        ]
    run_concurrently(tables.spark, *jobs)
    return tables


def build_dump_stages(
    dump: Dump, options: LoadOptions = DEFAULT_OPTIONS
) -> StageCheckpoints:
    """Build stage checkpoints that are invalidated when the dump's files or the options change."""
    if not dump.paths:
        raise ValueError("a restartable run needs to know where its dump is stored")
    return (
        StageCheckpoints(dump.segments.sparkSession)
        .reading(*dump.paths)
        .depending_on(options)
    )


def reconcile_record_counts(
    dump: Dump, tables: Tables, kinds: Sequence[str] = RECORD_KINDS
) -> DataFrame:
    """Count the dump's files and its written, skipped and rejected records for each kind."""

    def summarize_kind(kind: str) -> DataFrame:
        user_col = "creatorId" if kind == "contracts" else "userId"
        quarantined_df = tables.spark.read.schema("reason string").parquet(
            quarantine_path(tables.folder, kind)
        )
        dfs = [
            getattr(tables, kind).select(
                *named_columns(written="true", user=user_col), "createdTime"
            ),
            quarantined_df,
            dump.of_kind(kind).segments.select("file_name").distinct(),
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        )
        return combined_df.select(
            *named_columns(
                kind=f"'{kind}'",
                num_files="count(file_name)",
                num_records="count(written) + count(reason)",
                num_written="count(written)",
                num_skipped=f"count_if(NOT {_IS_REJECTED})",
                num_rejected=f"count_if({_IS_REJECTED})",
                num_users="count(DISTINCT user)",
                min_time="min(createdTime)",
                max_time="max(createdTime)",
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_kind, kinds))
