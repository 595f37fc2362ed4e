"""Split files that each contain one large JSON array into their elements, in parallel.

Files are processed in segments of a few megabytes. The parser state at the start of a segment (whether
it is inside a string, and its nesting depth) depends on earlier segments, so there are three steps:

1. Scan each segment speculatively from all three possible start states, producing a small summary for each.
2. Chain the summaries in file order to resolve each segment's actual start state, which of its commas
   separate elements, and how many elements precede it.
3. In each task, stream a *run* of consecutive segments and split them at those commas. The task yields the
   elements that end in its run, in order, so it also reads the preceding segments that its first element spans.

Text read from files is never shuffled. A dump stored as a table of small chunks is scanned in its existing
partitions, and its text is shuffled once, when step 3 groups the chunks into runs.

Only the separating commas are dropped. A file is therefore a valid JSON array if and only if it has its
outer brackets and every fragment is a single JSON value, which is how it is validated.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.json_values import WHITESPACE_PATTERN, with_wrapped_json
from oddsloom.sources import files, json_segments
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import Tables, create_small_df

SEGMENT_BYTES = 8 << 20
SEGMENT_CHUNKS = 256
TASK_BYTES = 128 << 20
RUN_BYTES = 64 << 20
# The largest value that Spark can parse as a VARIANT.
MAX_ELEMENT_BYTES = 128 << 20

_FILE_KEY = ["kind", "file_name"]
_SEGMENT_KEY = [*_FILE_KEY, "segment_no"]
_ELEMENT_KEY = [*_FILE_KEY, "first_element", "element_no"]
_SEGMENT_SCHEMA = "kind string, file_name string, segment_no bigint"


@dataclass(frozen=True)
class Dump:
    """A set of JSON array files, represented by segment metadata and a function that reads segments in a task.

    ``paths`` are the dump's storage locations, if known. ``num_tasks`` is set when the segment rows only
    reference the text, since their size then does not reflect the workload. ``chunks`` holds the
    segment text if the dump is stored in a table.
    """

    segments: DataFrame
    read: json_segments.SegmentReader
    paths: tuple[str, ...] = ()
    num_tasks: int | None = None
    chunks: DataFrame | None = None

    def of_kind(self, kind: str) -> Dump:
        """Filter the dump to the files of one record kind."""
        kind_filter = F.col("kind") == kind
        return replace(
            self,
            segments=self.segments.filter(kind_filter),
            chunks=self.chunks and self.chunks.filter(kind_filter),
        )

    def scans(self) -> DataFrame:
        """Compute each segment's ``size`` and its three speculative ``scans`` without shuffling any text."""
        scan_schema = f"{_SEGMENT_SCHEMA}, size bigint, scans array<array<bigint>>"
        if self.chunks is None:
            repartitioned = self.segments.repartition(self.num_tasks, *_SEGMENT_KEY)
            return repartitioned.mapInArrow(
                partial(json_segments.scan_segments, self.read), scan_schema
            )
        return (
            self.chunks.mapInArrow(
                json_segments.scan_chunk_runs, f"chunk_no bigint, {scan_schema}"
            )
            .repartition(*_SEGMENT_KEY)
            .sortWithinPartitions(*_SEGMENT_KEY, "chunk_no")
            .mapInArrow(json_segments.chain_scans, scan_schema)
        )


def load_dump_from_files(
    spark: SparkSession, paths: Mapping[str, str], segment_bytes: int = SEGMENT_BYTES
) -> Dump:
    """Load uncompressed UTF-8 files of any size and number, given a file, directory or glob per record kind.

    The file listing is materialized once, so all steps see the same files. An empty file raises ``ValueError``.
    """
    files_df = create_small_df(spark, [], "kind string, file_name string, size bigint")
    for kind, path in paths.items():
        listing = files.list_data_files(spark, path)
        if num_empty := files.count_empty_files(listing):
            raise ValueError(
                f"an empty file is not one JSON array, and {path} has {num_empty}"
            )
        files_df = files_df.union(listing.select(F.lit(kind), "path", "length"))
    files_df = materialize(files_df.hint("rebalance"))
    last_segment = f"(size - 1) DIV {segment_bytes}"
    segments = files_df.select(
        *_FILE_KEY, *named_columns(segment_no=f"explode(sequence(0L, {last_segment}))")
    )
    total_bytes = files_df.selectExpr("coalesce(sum(size), 0)").first()[0]
    num_tasks = max(
        math.ceil(total_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    return Dump(
        segments,
        partial(json_segments.read_file_range, width=segment_bytes),
        tuple(paths.values()),
        num_tasks,
    )


def load_dump_from_chunks(
    chunks: DataFrame, segment_chunks: int = SEGMENT_CHUNKS
) -> Dump:
    """Load files stored in a table with one ``body`` per ``kind``, ``file_name`` and ``chunk_no``."""
    chunks = chunks.select(
        *_FILE_KEY,
        "chunk_no",
        "body",
        *named_columns(segment_no=f"chunk_no DIV {segment_chunks}"),
    )
    segments = chunks.select(*_SEGMENT_KEY).distinct()
    return Dump(
        segments,
        json_segments.read_body,
        chunks=chunks.withColumn("body", F.expr("binary(body)")),
    )


def load_stored_dump(tables: Tables) -> Dump:
    """Load the dump from a data directory's chunk table."""
    return replace(
        load_dump_from_chunks(tables.dump_chunks), paths=(tables.path("dump_chunks"),)
    )


def split_elements(
    dump: Dump, max_element_bytes: int = MAX_ELEMENT_BYTES, run_bytes: int = RUN_BYTES
) -> DataFrame:
    """Return one row per top-level element: ``kind``, ``file_name``, zero-based ``element_no`` and ``line``.

    The elements of a run stay contiguous and ordered, and share its ``first_element``. Excluding that element,
    a run holds at most ``run_bytes`` or the size of the longest element, whichever is larger. Missing outer
    brackets raise an error. The elements are not parsed; use :func:`checked` to validate them.
    """
    split_points = _cuts(dump, max_element_bytes)
    segment_rows = split_points.select("*", *named_columns(chunk_no="-1L"))
    if dump.chunks is not None:
        segment_rows = segment_rows.unionByName(dump.chunks, allowMissingColumns=True)
    num_segments, max_segment_bytes, max_overlap = split_points.selectExpr(
        "count(*)", "max(size)", "coalesce(max(reach), 0)"
    ).first()
    segments_per_core = math.ceil(
        num_segments / split_points.sparkSession.sparkContext.defaultParallelism
    )
    # A run is at least as long as its overlap with the previous run, so a segment belongs to at most two runs.
    run_length = max(
        min(run_bytes // (max_segment_bytes or 1), segments_per_core), max_overlap, 1
    )
    num_tasks = max(math.ceil(num_segments / run_length), 1)
    runs = (
        segment_rows.select(
            "*",
            *named_columns(
                run=f"explode(sequence(segment_no DIV {run_length}, (segment_no + {max_overlap}) DIV {run_length}))"
            ),
        )
        .repartitionById(
            num_tasks, F.expr(f"int(pmod(hash(kind, file_name) + run, {num_tasks}))")
        )
        .sortWithinPartitions(*_FILE_KEY, "run", "segment_no", "chunk_no")
        .select("*", *named_columns(is_own=f"run = segment_no DIV {run_length}"))
    )
    fragments = runs.mapInArrow(
        partial(json_segments.elements_of_runs, dump.read),
        "kind string, file_name string, first_element bigint, element_no bigint, text binary, is_last boolean",
    )
    return _strip_outer_brackets(
        fragments.select(*_ELEMENT_KEY, "is_last", *named_columns(line="string(text)"))
    )


def _cuts(dump: Dump, max_element_bytes: int) -> DataFrame:
    """Find the split points in each segment (steps 1 and 2), failing fast on malformed files.

    An unmatched quote or bracket can make the rest of a file look like one element, which is rejected here
    before any task has to buffer it. Truncated files are also rejected, before existing output is overwritten.
    """
    split_points = (
        dump.scans()
        .repartition(*_FILE_KEY)
        .sortWithinPartitions(*_SEGMENT_KEY)
        .mapInArrow(
            json_segments.find_cuts,
            f"{_SEGMENT_SCHEMA}, size bigint, first_element bigint, commas bigint, first_comma bigint,"
            " last_comma bigint, is_last boolean, is_closed boolean, open_bytes bigint, reach bigint",
        )
    )
    oversized_error = _invalid_array_error_expr(
        f"'element ', first_element, ' does not end within {max_element_bytes} bytes'"
    )
    unclosed_error = _invalid_array_error_expr(
        "'its quotes or brackets do not pair up'"
    )
    is_valid = f"""CASE WHEN open_bytes > {max_element_bytes} THEN {oversized_error}
                        WHEN is_last AND NOT is_closed THEN {unclosed_error}
                        ELSE true END"""
    return materialize(split_points.filter(is_valid))


def _invalid_array_error_expr(reason: str) -> str:
    return f"raise_error(concat(file_name, ' is not one JSON array: ', {reason}))"


def _strip_outer_brackets(fragments: DataFrame) -> DataFrame:
    """Strip ``[`` from each file's first fragment and ``]`` from its last. An empty array yields no rows."""
    opening_pattern = rf"r'\A\x{{FEFF}}?{WHITESPACE_PATTERN}\['"
    trimmed = "trim(TRAILING concat(' ', chr(9), chr(10), chr(13)) FROM line)"
    strip_opening_expr = f"""CASE WHEN element_no > 0 THEN line
                      WHEN line RLIKE {opening_pattern} THEN regexp_replace(line, {opening_pattern}, '')
                      ELSE {_invalid_array_error_expr("'it does not start with ['")} END"""
    strip_closing_expr = f"""CASE WHEN NOT is_last THEN line
                      WHEN endswith({trimmed}, ']') THEN left({trimmed}, length({trimmed}) - 1)
                      ELSE {_invalid_array_error_expr("'it does not end with ]'")} END"""
    return (
        fragments.select(
            *_ELEMENT_KEY, "is_last", *named_columns(line=strip_opening_expr)
        )
        .select(*_ELEMENT_KEY, "is_last", *named_columns(line=strip_closing_expr))
        .filter(
            rf"NOT (element_no = 0 AND is_last AND line RLIKE r'\A{WHITESPACE_PATTERN}\z')"
        )
        .drop("is_last")
    )


def checked(elements: DataFrame) -> DataFrame:
    """Collapse each element onto one line, failing if it is not a single valid JSON value.

    In valid JSON a raw line break is always outside a string, so removing it does not change any value.
    """
    strip_newlines_expr = rf"regexp_replace(line, r'[\r\n]{WHITESPACE_PATTERN}', '')"
    single_line_expr = f"trim(IF(contains(line, chr(10)) OR contains(line, chr(13)), {strip_newlines_expr}, line))"
    invalid_json_error = _invalid_array_error_expr(
        "'element ', element_no, ' is not a JSON value'"
    )
    other_columns = [name for name in elements.columns if name != "line"]
    parsed = with_wrapped_json(elements, "line", "_parsed")
    return parsed.select(
        *other_columns,
        *named_columns(
            line=f"IF(_parsed IS NULL, {invalid_json_error}, {single_line_expr})"
        ),
    )
