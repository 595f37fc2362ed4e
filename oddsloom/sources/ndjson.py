"""Read, parse, number and write the lines of newline-delimited JSON (NDJSON) files.

Files may be compressed, may use LF, CR or CRLF line endings, and may start with a byte-order mark.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.json_values import (
    parts_column_name,
    classify_syntax_error,
    with_parsed_json,
)
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import PRECEDING_ROWS_FRAME, over_clause
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import write_table

# A line's position as known to the task reading it: its file, its input split, and its order within the split.
LINE_POSITION_COLUMNS = ("_file", "_split", "_row")


class MalformedLineError(ValueError):
    """Raised when a line is not exactly one JSON value."""


def _read_lines(spark: SparkSession, paths: tuple[str, ...]) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").text(list(paths))


def read_ndjson(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read the files under ``paths``, returning each ``line`` with its ``source_file``."""
    return _read_lines(spark, paths).selectExpr(
        "_metadata.file_path AS source_file", "value AS line"
    )


def read_ndjson_with_positions(
    spark: SparkSession, *paths: str, by_folder: bool = False
) -> DataFrame:
    """Read lines with ``LINE_POSITION_COLUMNS``. ``by_folder`` treats a folder's files, in name order, as one file."""
    source_expr = "_metadata.file_path"
    split_expr = "_metadata.file_block_start"
    if by_folder:
        source_expr = f"left({source_expr}, length({source_expr}) - length(_metadata.file_name) - 1)"
        split_expr = f"struct(_metadata.file_name, {split_expr})"
    position_columns = named_columns(
        _file=f"xxhash64({source_expr})",
        _split=split_expr,
        _row="monotonically_increasing_id()",
    )
    return _read_lines(spark, paths).select(
        *named_columns(source_file=source_expr),
        *position_columns,
        *named_columns(line="value"),
    )


def with_line_numbers(df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Replace the ``LINE_POSITION_COLUMNS`` of ``df`` with each row's 1-based ``line_no`` in its file.

    ``all_lines_df`` holds the position of every line. Both must come from the same materialized or cached scan, as
    another scan may split the files differently. Only per-split counts are shuffled, regardless of file size.
    """
    preceding_lines_expr = f"coalesce(sum(lines) {over_clause(['_file'], ['_split'], PRECEDING_ROWS_FRAME)}, 0)"
    offsets_df = materialize(
        all_lines_df.groupBy("_file", "_split")
        .agg(*named_columns(first_row="min(_row)", lines="count(*)"))
        .select(
            "_file",
            "_split",
            *named_columns(_shift=f"{preceding_lines_expr} + 1 - first_row"),
        )
    )
    other_columns = [
        name
        for name in df.columns
        if name not in ("source_file", *LINE_POSITION_COLUMNS)
    ]
    return join_dimension(df, offsets_df, "_file", "_split").select(
        "source_file", *named_columns(line_no="_row + _shift"), *other_columns
    )


def scan_ndjson(
    spark: SparkSession,
    *paths: str,
    malformed: Literal["fail", "skip", "keep"] = "fail",
    by_folder: bool = False,
    table: str | None = None,
) -> DataFrame:
    """Parse the files under ``paths`` without a schema into ``source_file``, ``line_no`` and a VARIANT ``record``.

    The text is read once and materialized to the Parquet ``table``, or to scratch space by default, so later
    queries read only the columns they need. ``malformed`` controls lines that are not exactly one JSON value:
    ``fail`` raises with the first such line's number, ``skip`` drops them, and ``keep`` returns them with the
    error in ``problem`` and the raw text in ``line``. Both columns are null for valid lines.
    """
    if malformed not in ("fail", "skip", "keep"):
        raise ValueError(f"malformed must be fail, skip or keep, not {malformed!r}")
    parsed_df = with_parsed_json(
        read_ndjson_with_positions(spark, *paths, by_folder=by_folder), "line", "record"
    ).select(
        "source_file",
        *LINE_POSITION_COLUMNS,
        "record",
        parts_column_name("record"),
        *named_columns(
            problem=f"IF(record IS NULL, {classify_syntax_error('line')}, NULL)",
            line="IF(record IS NULL, line, NULL)",
        ),
    )
    materialized_df = write_table(parsed_df, table) if table else materialize(parsed_df)
    records_df = with_line_numbers(materialized_df, materialized_df)
    if malformed == "keep":
        return records_df
    if malformed == "fail":
        malformed_df = records_df.filter("problem IS NOT NULL")
        count, first_error = malformed_df.selectExpr(
            "count(*)", "min(struct(source_file, line_no, problem))"
        ).first()
        if count:
            raise MalformedLineError(
                f"line {first_error[1]} of {first_error[0]} is {first_error[2]}, the first of {count} malformed"
            )
    return records_df.filter("problem IS NULL")


def write_ndjson(
    lines_df: DataFrame, path: str, *partition_columns: str, **options: object
) -> None:
    """Overwrite ``path`` with the ``line`` column, partitioned by ``partition_columns``."""
    writer = lines_df.select("line", *partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.options(partitionOverwriteMode="static", **options).mode("overwrite").text(
        path
    )


def write_sorted_ndjson(
    lines_df: DataFrame, path: str, sort_column: str, *partition_columns: str
) -> None:
    """Overwrite ``path`` so that each partition's files, in name order, hold lines sorted by ``sort_column``.

    A line that starts with a byte-order mark is prefixed with a space so the mark is not mistaken for the file's.
    """
    escaped_line = named_columns(
        line=r"IF(startswith(line, '\uFEFF'), concat(' ', line), line)"
    )
    partitioned_df = lines_df.select(
        *partition_columns, sort_column, *escaped_line
    ).repartitionByRange(*partition_columns, sort_column)
    write_ndjson(
        partitioned_df.sortWithinPartitions(*partition_columns, sort_column),
        path,
        *partition_columns,
    )


def write_numbered_lines(lines_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with NDJSON partitioned by shard, prefixing each line with ``shard:line_id`` and a tab.

    The prefix also prevents a byte-order mark at the start of a line from being mistaken for the file's.
    """
    write_ndjson(
        lines_df.selectExpr(
            "shard", r"concat(shard, ':', line_id, '\t', line) AS line"
        ),
        path,
        "shard",
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``line_id``, ``shard`` and ``line`` written by :func:`write_numbered_lines`."""
    prefix_expr = r"substring_index(line, '\t', 1)"
    return read_ndjson(spark, path).selectExpr(
        f"bigint(substring_index({prefix_expr}, ':', -1)) AS line_id",
        f"int(substring_index({prefix_expr}, ':', 1)) AS shard",
        r"substring(line, instr(line, '\t') + 1) AS line",
    )


def write_elements(elements_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the array elements of dump files, one NDJSON file per run of consecutive elements.

    The output is partitioned as ``kind=KIND/file=NAME/first=NUMBER``, so sorting a dump file's paths restores its
    original line order. A line's origin can be derived from its path and position, so it is not stored.
    ``NAME`` is percent-encoded, with a tilde in place of the percent sign.
    """
    encoded_name_expr = "replace(replace(url_encode(file_name), '*', '%2A'), '%', '~')"
    output_df = elements_df.select(
        "kind",
        *named_columns(file=encoded_name_expr, first="lpad(first_element, 15, '0')"),
        "element_no",
        "line",
    )
    partition_columns = ("kind", "file", "first")
    write_ndjson(
        output_df.sortWithinPartitions(*partition_columns, "element_no"),
        path,
        *partition_columns,
        maxRecordsPerFile=0,
    )


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``kind``, ``file_name``, ``element_no`` and ``line`` written by :func:`write_elements`.

    Runs are bounded in size, so each file is read as a single value. No shuffle is needed.
    """

    def extract_partition_value(group_index: int) -> str:
        value_expr = f"regexp_extract(_metadata.file_path, '/kind=([^/]*)/file=([^/]*)/first=([0-9]+)/[^/]*$', {group_index})"
        return f"IF({value_expr} = '__HIVE_DEFAULT_PARTITION__', '', {value_expr})"

    return (
        spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        .select(
            "value",
            *named_columns(
                kind=extract_partition_value(1),
                file=extract_partition_value(2),
                first=f"bigint({extract_partition_value(3)})",
            ),
        )
        .selectExpr("*", "url_decode(replace(file, '~', '%')) AS file_name")
        .selectExpr(
            "kind",
            "file_name",
            "first",
            r"posexplode(split(value, '\n')) AS (position, line)",
        )
        .filter("line <> ''")
        .select(
            "kind", "file_name", *named_columns(element_no="first + position"), "line"
        )
    )
