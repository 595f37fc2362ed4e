"""Ingestion tests. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import SparkRuntimeException

from oddsloom import schemas
from oddsloom.ingest.loading import (
    LoadOptions,
    RejectedLinesError,
    load_dump,
    load_lines,
    quarantine_path,
)
from oddsloom.ingest.records import validate_lines
from oddsloom.ingest.text import extract_text
from oddsloom.plans import ingestion
from oddsloom.sources.json_array import load_dump_from_files
from oddsloom.sources.ndjson import read_ndjson
from oddsloom.sources.tables import Tables
from tests.support import assert_rows, bet, comment, frame, market, write_tables

ABSENT = object()


def _line(record: dict, **raw_overrides) -> str:
    """Serialize ``record`` as JSON, overriding fields with raw JSON text and omitting those set to ``ABSENT``."""
    fields = {key: json.dumps(value) for key, value in record.items()} | raw_overrides
    return (
        "{"
        + ", ".join(
            f'"{key}": {text}' for key, text in fields.items() if text is not ABSENT
        )
        + "}"
    )


def _make_lines_df(spark, lines):
    rows = [
        {"line_id": line_id, "shard": 1, "line": text}
        for line_id, text in enumerate(lines)
    ]
    return frame(spark, "bet_lines", rows)


def _validate_lines(spark, kind: str, lines) -> list:
    return (
        validate_lines(_make_lines_df(spark, lines), kind)
        .drop("record")
        .orderBy("line_id")
        .collect()
    )


def test_line_must_be_exactly_one_json_object(spark):
    valid = _line(bet())
    malformed = [
        "",
        " ",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid[1:],
        valid + valid,
        f"{valid} x",
        f"{valid},",
    ]
    malformed += [
        f"{valid},1",
        f"{valid}]",
        f"{valid},1]",
        valid.replace('"', "'"),
        valid[:-1] + ",}",
    ]
    malformed += [
        _line(bet(), amount="NaN"),
        _line(bet(), amount="01"),
        _line(bet(), outcome='"a\tb"'),
    ]
    rows = _validate_lines(spark, "bets", [valid, f" \t{valid} ", *malformed])
    assert [row.reason for row in rows] == [None, None, *["malformed"] * len(malformed)]


def test_valid_values_are_coerced_and_defaults_applied(spark):
    cases = [
        ("bets", "shares", '"2.5e1"', 25.0),
        ("bets", "shares", '"-3"', -3.0),
        ("bets", "amount", "10.7", 10.7),
        ("bets", "amount", "null", None),
        ("bets", "createdTime", "-3.9", -3),
        ("bets", "createdTime", "1.5e3", 1500),
        ("bets", "createdTime", "9223372036854775807", 2**63 - 1),
        ("bets", "userId", r'" é\"\ud83c\udfb2"', ' é"\U0001f3b2'),
        ("comments", "likes", ABSENT, 0),
        ("comments", "likes", "null", None),
        ("comments", "contractId", ABSENT, ""),
        ("comments", "id", "null", None),
        ("contracts", "volume", ABSENT, -1.0),
        ("contracts", "resolution", ABSENT, ""),
        ("contracts", "resolution", "null", None),
        ("contracts", "closeTime", "12.75", 12),
        ("contracts", "groupSlugs", '["b", null, "a", "b"]', ["b", None, "a", "b"]),
        ("contracts", "groupSlugs", "[null]", [None]),
        *(
            ("contracts", "groupSlugs", raw, [])
            for raw in (ABSENT, "null", '"x"', '{"0": "x"}', "[]")
        ),
    ]
    for kind, record in {
        "bets": bet(),
        "comments": comment(),
        "contracts": market(),
    }.items():
        kind_cases = [case[1:] for case in cases if case[0] == kind]
        rows = _validate_lines(
            spark, kind, [_line(record, **{key: raw}) for key, raw, _ in kind_cases]
        )
        actual = [
            (row.reason, row[key])
            for row, (key, _, _) in zip(rows, kind_cases, strict=True)
        ]
        assert actual == [(None, value) for _, _, value in kind_cases]


def test_invalid_bets_are_rejected(spark):
    bad_values = {
        "shares": ["null", '"1_0"', '" 1"', r'"1\n"', '"NaN"', '"1."', '""', "true"],
        "amount": ['"10"', "true", "[1]", "1e999"],
        "outcome": ["3", "{}"],
        "createdTime": [
            '"2024-07-01"',
            "9223372036854775808",
            "9.223372036854775808e18",
            "-1e30",
        ],
    }
    cases = [
        ({key: raw}, "bad_value", key)
        for key, raw_values in bad_values.items()
        for raw in raw_values
    ]
    cases += [
        (
            {"userId": ABSENT, "UserId": '"u"', "inner": '{"userId": "u"}'},
            "missing_key",
            "userId",
        ),
        (
            {"userId": ABSENT, "outcome": ABSENT, "amount": '"1"'},
            "missing_key",
            "outcome",
        ),
        ({"userId": "1", "contractId": "1"}, "bad_value", "contractId"),
    ]
    rows = _validate_lines(
        spark, "bets", [_line(bet(), **overrides) for overrides, _, _ in cases]
    )
    assert [(row.reason, row.field) for row in rows] == [case[1:] for case in cases]


def test_non_tradable_markets_are_skipped_and_invalid_markets_rejected(spark):
    cases = [
        (
            {"outcomeType": '"POLL"', "totalLiquidity": ABSENT, "id": ABSENT},
            "not_tradable",
            None,
        ),
        ({"outcomeType": '"POLL"', "totalLiquidity": "null"}, None, None),
        (
            {"outcomeType": '"poll"', "totalLiquidity": ABSENT},
            "missing_key",
            "totalLiquidity",
        ),
        (
            {"outcomeType": ABSENT, "totalLiquidity": ABSENT},
            "missing_key",
            "outcomeType",
        ),
        ({"isResolved": '"true"'}, "bad_value", "isResolved"),
        ({"groupSlugs": '["a", 1]'}, "bad_value", "groupSlugs"),
        ({"groupSlugs": '[["a"]]'}, "bad_value", "groupSlugs"),
    ]
    rows = _validate_lines(
        spark, "contracts", [_line(market(), **overrides) for overrides, _, _ in cases]
    )
    assert [(row.reason, row.field) for row in rows] == [case[1:] for case in cases]


def test_files_are_loaded_and_bad_lines_quarantined(spark, tmp_path):
    (tmp_path / "one.ndjson").write_text(
        f"{_line(bet(time=5))}\r\n\n{_line(bet(time=5))}"
    )
    (tmp_path / "two.ndjson").write_text(f"{_line(bet('v', time=6, amount=-3.9))}\n")
    lines_df = read_ndjson(
        spark, str(tmp_path / "one.ndjson"), str(tmp_path / "two.ndjson")
    )
    out_dir = str(tmp_path / "out")
    loaded_df = load_lines(lines_df, "bets", out_dir, LoadOptions(integer_money=True))
    assert_rows(
        loaded_df, [("u", "m", 1, "YES", 2.0, 5)] * 2 + [("v", "m", -3, "YES", 2.0, 6)]
    )
    (rejected,) = spark.read.parquet(quarantine_path(out_dir, "bets")).collect()
    assert rejected.source_file.endswith("one.ndjson") and rejected[1:] == (
        "malformed",
        None,
        "",
    )
    conformed_df = Tables(spark, out_dir).bets.select("amount", "isRedemption")
    assert_rows(conformed_df.distinct(), [(1.0, None), (-3.0, None)])


def test_integer_money_rejects_out_of_range_values(spark, tmp_path):
    lines_df = _make_lines_df(
        spark, [_line(market("a"), volume=ABSENT), _line(market("b"), volume="1e30")]
    )
    loaded_df = load_lines(
        lines_df, "contracts", str(tmp_path), LoadOptions(integer_money=True)
    )
    assert_rows(loaded_df.select("id", "totalLiquidity", "volume"), [("a", 100, -1)])


def test_strict_load_allows_skipped_lines_and_keeps_existing_table_on_failure(
    spark, tmp_path
):
    out_dir = str(tmp_path)
    strict_options = LoadOptions(strict=True)
    poll_line = _line(market(outcomeType="POLL"), totalLiquidity=ABSENT)
    load_lines(
        _make_lines_df(spark, [_line(market("old")), poll_line]),
        "contracts",
        out_dir,
        strict_options,
    )
    with pytest.raises(RejectedLinesError, match="1 lines"):
        load_lines(
            _make_lines_df(spark, [_line(market("new")), "{"]),
            "contracts",
            out_dir,
            strict_options,
        )
    assert_rows(Tables(spark, out_dir).contracts.select("id"), [("old",)])


def test_empty_input_overwrites_table_and_preserves_schema(spark, tmp_path):
    load_lines(_make_lines_df(spark, [_line(comment())]), "comments", str(tmp_path))
    load_lines(_make_lines_df(spark, []), "comments", str(tmp_path))
    loaded_df = spark.read.parquet(Tables(spark, str(tmp_path)).path("comments"))
    assert loaded_df.isEmpty() and loaded_df.schema == schemas.COMMENTS


def test_malformed_dump_writes_no_table(spark, tmp_path):
    (tmp_path / "bets.json").write_text(
        f"[{_line(bet())}, {_line(bet())} {_line(bet())}]"
    )
    dump = load_dump_from_files(spark, {"bets": str(tmp_path / "bets.json")})
    with pytest.raises(SparkRuntimeException, match="element 1 is not a JSON value"):
        load_dump(dump, str(tmp_path), ["bets"])
    assert not (tmp_path / "bets.parquet").exists()


def test_extracts_comment_text(spark):
    def make_node(node_type: str, *children) -> dict:
        content = [
            {"type": "text", "text": child} if isinstance(child, str) else child
            for child in children
        ]
        return {"type": node_type, "content": content}

    nested_node = make_node("paragraph", "deep")
    for _ in range(200):
        nested_node = make_node("quote", nested_node)
    mixed_node = make_node(
        "paragraph",
        " a",
        {"type": "mention", "text": "no"},
        7,
        make_node("paragraph", "inner"),
        "b ",
    )
    cases = [
        (
            {
                "content": make_node(
                    "doc", "loose", mixed_node, make_node("paragraph"), nested_node
                )
            },
            "content",
            " ab \ninner\ndeep",
        ),
        ({"content": make_node("paragraph", "root"), "text": "old"}, "content", "root"),
        ({"content": {}, "text": "old"}, "content", ""),
        ({"content": [make_node("paragraph", "x")], "text": "old\n"}, "text", "old\n"),
        ({"content": None, "text": 4}, None, None),
    ]
    lines_df = _make_lines_df(
        spark, [*(_line(comment(**body)) for body, _, _ in cases), '{"text": "no id"}']
    )
    assert_rows(
        extract_text(lines_df), [(n, "c", *case[1:]) for n, case in enumerate(cases)]
    )


def test_lines_are_validated_and_parsed_at_any_nesting_depth(spark):
    def nest_in_quotes(depth: int, innermost: str) -> str:
        return '{"type": "quote", "content": [' * depth + innermost + "]}" * depth

    paragraph = (
        '{"type": "paragraph", "content": [{"type": "text", "text": "[deep\\"}"}]}'
    )
    valid = [
        _line(comment(likes=3), content=nest_in_quotes(depth, paragraph))
        for depth in (440, 500, 20_000)
    ]
    valid.append(
        _line(
            comment(likes=3),
            content=nest_in_quotes(1, ", ".join(["{}"] * 2000 + [paragraph])),
        )
    )
    malformed = [
        _line(comment(), content=nest_in_quotes(600, bad_json))
        for bad_json in ("1 2", "NaN", "[}", "[", '"')
    ]
    lines = [*valid, *malformed, valid[1] + valid[1], f"{valid[1]}, 1"]
    results = [
        (row.reason, row.likes) for row in _validate_lines(spark, "comments", lines)
    ]
    assert results[:4] == [(None, 3)] * 4 and {reason for reason, _ in results[4:]} == {
        "malformed"
    }
    assert_rows(
        extract_text(_make_lines_df(spark, lines)),
        [(n, "c", "content", '[deep"}') for n in range(4)],
    )


def test_any_line_with_byte_order_mark_is_quarantined_with_its_line_id(spark, tmp_path):
    bom_line = f"\ufeff{_line(bet())}"
    lines = [
        {"line_id": line_id, "shard": 4, "line": bom_line} for line_id in (5, 6, 7)
    ]
    data_dir = write_tables(
        tmp_path,
        bet_lines=[*lines, {"line_id": 8, "shard": 4, "line": f"\t{_line(bet())}"}],
    )
    assert ingestion.ingest_bets(spark, data_dir, f"{data_dir}/out").count() == 1
    quarantine_df = spark.read.parquet(quarantine_path(f"{data_dir}/out", "bets"))
    assert_rows(
        quarantine_df,
        [(line_id, 4, "malformed", None, bom_line) for line_id in (5, 6, 7)],
    )
