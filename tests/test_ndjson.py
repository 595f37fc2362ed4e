"""Tests for NDJSON scanning and loading. All input files, including malformed lines, are synthetic."""

from __future__ import annotations

import gzip
import json

import pytest

from oddsloom import cli
from oddsloom.functions.json_values import canonical_json
from oddsloom.ingest.loading import LoadOptions, load_files, quarantine_path
from oddsloom.ingest.records import ExtraColumn
from oddsloom.plans import ingestion, profit
from oddsloom.sources.ndjson import (
    MalformedLineError,
    read_ndjson_with_positions,
    scan_ndjson,
)
from tests.support import assert_rows, bet, market, settings, write_tables

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
}


def test_lines_are_numbered_across_splits_line_endings_and_compression(spark, tmp_path):
    lines = [
        json.dumps({"n": n, "padding": "x" * (4000 if n == 70 else n % 9)})
        for n in range(1, 201)
    ]
    (tmp_path / "unix").write_text("\n".join(lines))
    (tmp_path / "windows").write_bytes("\r\n".join([*lines, ""]).encode("utf-8-sig"))
    (tmp_path / "packed.gz").write_bytes(
        gzip.compress("\n".join([*lines, ""]).encode())
    )
    (tmp_path / "empty").write_text("")
    with settings(spark, TINY_SPLITS_CONF):
        assert (
            read_ndjson_with_positions(spark, str(tmp_path)).rdd.getNumPartitions() > 10
        )
        records_df = scan_ndjson(spark, str(tmp_path))
    actual_df = records_df.selectExpr(
        "substring_index(source_file, '/', -1)",
        "line_no",
        "variant_get(record, '$.n', 'int')",
    )
    assert_rows(
        actual_df,
        [
            (name, n, n)
            for name in ("unix", "windows", "packed.gz")
            for n in range(1, 201)
        ],
    )


def test_malformed_lines_raise_by_default_and_can_be_skipped_or_kept(spark, tmp_path):
    path = tmp_path / "bets.ndjson"
    path.write_text('{"a": 1}\nnull\n{"a": \n\n' + "[" * 5000 + "]" * 5000 + "\n")
    with pytest.raises(
        MalformedLineError, match=r"line 3 of .*bets.ndjson is cut_off, the first of 2"
    ):
        scan_ndjson(spark, str(path))
    assert_rows(
        scan_ndjson(spark, str(path), malformed="skip").select("line_no"),
        [(1,), (2,), (5,)],
    )
    malformed_df = scan_ndjson(spark, str(path), malformed="keep").filter(
        "record IS NULL"
    )
    assert_rows(
        malformed_df.select("line_no", "problem", "line"),
        [(3, "cut_off", '{"a": '), (4, "blank", "")],
    )


def test_load_quarantines_rejects_with_source_file_and_line_number(spark, tmp_path):
    lines = [json.dumps(bet(amount="?" if n % 40 == 0 else n)) for n in range(1, 101)]
    paths = [tmp_path / "one", tmp_path / "two"]
    paths[0].write_text("\n".join(lines))
    paths[1].write_text("\n".join(["", *lines[:45]]))
    with settings(spark, TINY_SPLITS_CONF):
        loaded_df = load_files(
            spark, list(map(str, paths)), "bets", str(tmp_path / "out")
        )
    quarantine_df = spark.read.parquet(quarantine_path(str(tmp_path / "out"), "bets"))
    assert_rows(
        quarantine_df.selectExpr("right(source_file, 3)", "line_no", "field"),
        [
            ("one", 40, "amount"),
            ("one", 80, "amount"),
            ("two", 1, None),
            ("two", 41, "amount"),
        ],
    )
    assert loaded_df.count() == 142 and sorted(loaded_df.columns) == sorted(bet())


def test_extra_columns_are_loaded_by_json_path_validated_and_used_downstream(
    spark, tmp_path
):
    records = [
        bet(amount=-4.0, isRedemption=True),
        bet(fees={"creatorFee": 0.25}),
        bet(fees={"creatorFee": "free"}),
    ]
    (tmp_path / "bets.ndjson").write_text("\n".join(map(json.dumps, records)))
    lake_dir = write_tables(tmp_path / "lake", contracts=[market()])
    column_args = [
        "--column",
        "isRedemption:boolean",
        "--column",
        "fee=fees.creatorFee:double",
    ]
    cli.main(
        ["load", "bets", str(tmp_path / "bets.ndjson"), "--out", lake_dir, *column_args]
    )
    assert_rows(
        spark.read.parquet(f"{lake_dir}/bets.parquet").select("isRedemption", "fee"),
        [(True, None), (None, 0.25)],
    )
    assert_rows(
        spark.read.parquet(quarantine_path(lake_dir, "bets")).select(
            "line_no", "field"
        ),
        [(3, "fee")],
    )
    assert_rows(
        profit.position_cash_flows(spark, lake_dir).select("sale_value", "redeemed"),
        [(0.0, 4.0)],
    )


@pytest.mark.parametrize(
    "column",
    ["fee", "fees.total:double", "x:date", "x=fills[*].amount:double", "AMOUNT:double"],
)
def test_invalid_extra_column_is_rejected(spark, tmp_path, column):
    with pytest.raises(ValueError):
        load_files(
            spark,
            [str(tmp_path)],
            "bets",
            str(tmp_path),
            LoadOptions(extra=(ExtraColumn.parse(column),)),
        )


def test_scan_job_numbers_lines_consecutively_across_shard_files(
    spark, many_partitions, tmp_path
):
    texts = {
        n: f'{{"id": "b{n}"}}' if n % 2 else "\N{BYTE ORDER MARK}{}"
        for n in range(1, 41)
    }
    lines = [
        {"line_id": n**11 - 10**17, "shard": -3, "line": text}
        for n, text in reversed(texts.items())
    ]
    input_dir = write_tables(tmp_path / "data", bet_lines=lines)
    scanned_df = ingestion.ndjson_scan(spark, input_dir, str(tmp_path)).select(
        "shard", "line_no", "problem", "record_id"
    )
    assert_rows(
        scanned_df,
        [(-3, n, *((None, f"b{n}") if n % 2 else ("invalid", None))) for n in texts],
    )
    assert len(list(tmp_path.glob("exports/kind=bets/shard=-3/part-*"))) > 3
    with pytest.raises(MalformedLineError, match="line 2 of .*shard=-3 is invalid"):
        ingestion.ndjson_scan(spark, input_dir, strict=True)
    valid_dir = write_tables(tmp_path / "sound", bet_lines=lines[-1:])
    assert_rows(
        ingestion.ndjson_scan(spark, valid_dir, strict=True),
        [("bets", -3, 1, None, "object", "b1", 1)],
    )


@pytest.mark.parametrize("allowed", [False, True])
def test_allow_duplicate_keys_conf_applies_at_any_nesting_depth(
    spark, tmp_path, allowed
):
    brackets = [("[" * depth, "]" * depth) for depth in (1, 1200)]
    (tmp_path / "bets.ndjson").write_text(
        "".join(f'{left}{{"a":1,"a":2}}{right}\n' for left, right in brackets)
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": str(allowed)}):
        records_df = scan_ndjson(spark, str(tmp_path), malformed="keep")
    expected = [
        (line_no, f'{left}{{"a":2}}{right}' if allowed else None)
        for line_no, (left, right) in enumerate(brackets, 1)
    ]
    assert_rows(
        records_df.selectExpr("line_no", canonical_json("record", "record")), expected
    )
