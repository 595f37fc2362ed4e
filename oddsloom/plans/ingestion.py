"""Jobs that ingest raw exports and dumps into typed tables, and profile the raw data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.json_values import (
    num_keys,
    string_member,
    type_name,
    with_parsed_json,
)
from oddsloom.ingest.fields import ADDITIONAL_FIELDS, extract_fields
from oddsloom.ingest.loading import (
    DEFAULT_OPTIONS,
    LoadOptions,
    reconcile_record_counts,
    load_dump,
    load_lines,
    quarantine_path,
)
from oddsloom.ingest.profile import profile_fields
from oddsloom.ingest.records import select_quarantined, validate_lines
from oddsloom.ingest.text import extract_text
from oddsloom.sources import files
from oddsloom.sources.json_array import (
    Dump,
    checked,
    load_dump_from_files,
    split_elements,
    load_stored_dump,
)
from oddsloom.sources.ndjson import (
    read_elements,
    read_numbered_lines,
    scan_ndjson,
    write_elements,
    write_sorted_ndjson,
    write_numbered_lines,
)
from oddsloom.sources.scratch import resolve_output_dir
from oddsloom.sources.tables import RECORD_KINDS, Tables, write_table


def json_array_to_ndjson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the dump's JSON arrays to NDJSON partitioned by kind, and return one row per element."""
    elements = _convert_to_ndjson(
        load_stored_dump(Tables(spark, data_dir)),
        resolve_output_dir(spark, out_dir),
        RECORD_KINDS,
    )
    summary_columns = named_columns(
        record_id=string_member("record", "id"), num_keys=num_keys("record")
    )
    return with_parsed_json(elements, "line", "record").select(
        "file_name", "element_no", *summary_columns, "line"
    )


def convert_dump_files(
    spark: SparkSession, paths: Mapping[str, str], out_dir: str
) -> DataFrame:
    """Convert JSON array files (one path per kind) to NDJSON; return the written lines with their source metadata."""
    return _convert_to_ndjson(load_dump_from_files(spark, paths), out_dir, paths)


def _convert_to_ndjson(dump: Dump, out_dir: str, kinds: Iterable[str]) -> DataFrame:
    """Overwrite the ``ndjson`` directory with one partition per kind, including empty ones, and read it back.

    No other copy of the text is written.
    """
    spark = dump.segments.sparkSession
    ndjson_dir = f"{out_dir}/ndjson"
    write_elements(checked(split_elements(dump)), ndjson_dir)
    for kind in kinds:
        files.make_folder(spark, f"{ndjson_dir}/kind={kind}")
    return read_elements(spark, ndjson_dir)


def _load_export(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    out_dir: str | None,
    options: LoadOptions,
) -> DataFrame:
    """Write an export's shards to a landing directory as line-numbered NDJSON, then load them."""
    out_dir = resolve_output_dir(spark, out_dir)
    landing_dir = f"{out_dir}/raw/{kind}"
    write_numbered_lines(Tables(spark, data_dir).export_lines(kind), landing_dir)
    return load_lines(read_numbered_lines(spark, landing_dir), kind, out_dir, options)


def ingest_bets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite the typed table in ``out_dir`` with the exported bets; quarantine invalid lines."""
    return _load_export(spark, data_dir, "bets", out_dir, options)


def ingest_contracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite the typed table in ``out_dir`` with the tradable exported markets; quarantine the rest."""
    return _load_export(spark, data_dir, "contracts", out_dir, options)


def ingest_comments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite the typed table in ``out_dir`` with the exported comments; quarantine invalid lines."""
    return _load_export(spark, data_dir, "comments", out_dir, options)


def ingest_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the dump into bets, markets and comments tables, and reconcile the record counts."""
    dump = load_stored_dump(Tables(spark, data_dir))
    return reconcile_record_counts(
        dump, load_dump(dump, resolve_output_dir(spark, out_dir), options=options)
    )


def ingest_dump_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    out_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load JSON array files (one path per kind) into typed tables, and reconcile the record counts."""
    dump = load_dump_from_files(spark, paths)
    return reconcile_record_counts(
        dump, load_dump(dump, out_dir, list(paths), options), list(paths)
    )


def _with_kind(rows: DataFrame, kind: str) -> DataFrame:
    return rows.select(*named_columns(kind=f"'{kind}'"), "*")


def _union_exports(tables: Tables) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (_with_kind(tables.export_lines(kind), kind) for kind in RECORD_KINDS),
    )


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rejected export lines to quarantine, with the rejection reason and the offending key."""
    tables = Tables(spark, data_dir)
    rejected_dfs = [
        _with_kind(select_quarantined(validate_lines(tables.export_lines(k), k), k), k)
        for k in RECORD_KINDS
    ]
    path = quarantine_path(resolve_output_dir(spark, out_dir), "exports")
    return write_table(reduce(DataFrame.unionByName, rejected_dfs), path)


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each top-level key of the exports is absent, null or of each JSON type."""
    return profile_fields(_union_exports(Tables(spark, data_dir)))


def ndjson_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the export files without a schema, and return a record summary or parse error for each numbered line.

    Each shard is written as a directory of plain NDJSON, and the parsed records are saved to ``records.parquet``.
    If ``strict`` is set, fail with an error identifying the first malformed line instead.
    """
    output_tables = Tables(spark, resolve_output_dir(spark, out_dir))
    landing_dir = f"{output_tables.folder}/exports"
    write_sorted_ndjson(
        _union_exports(Tables(spark, data_dir)), landing_dir, "line_id", "kind", "shard"
    )
    policy = "fail" if strict else "keep"
    records = scan_ndjson(
        spark,
        landing_dir,
        malformed=policy,
        by_folder=True,
        table=output_tables.path("records"),
    )
    kind, shard = (
        f"regexp_extract(source_file, 'kind=([^/]*)/shard=([^/]*)$', {group})"
        for group in (1, 2)
    )
    return records.select(
        *named_columns(kind=kind, shard=f"int({shard})"),
        "line_no",
        "problem",
        *named_columns(
            json_type=type_name("record"),
            record_id=string_member("record", "id"),
            num_keys=num_keys("record"),
        ),
    )


def json_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Extract ``fields`` from the exports, defaulting to the nested and optional fields that the typed tables omit."""
    tables = Tables(spark, data_dir)
    field_dfs = [
        _with_kind(
            extract_fields(tables.export_lines(k), fields or ADDITIONAL_FIELDS[k]), k
        )
        for k in RECORD_KINDS
    ]
    return reduce(DataFrame.unionByName, field_dfs)


def comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text of each exported comment."""
    return extract_text(Tables(spark, data_dir).export_lines("comments"))
