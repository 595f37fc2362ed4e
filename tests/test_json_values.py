"""Test that JSON validation is consistent at any size and depth. All inputs, valid or corrupt, are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oddsloom.functions.deep_json import MAX_PART_DEPTH
from oddsloom.functions.expressions import named_columns
from oddsloom.functions.json_values import (
    canonical_json,
    classify_syntax_error,
    with_parsed_json,
)
from oddsloom.ingest.fields import extract_fields
from oddsloom.ingest.records import validate_lines
from tests.support import assert_rows, bet, frame, market, tuples

_FEW_LARGE_EXAMPLES = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
_TEXT_STRATEGY = st.text('"\\[]{},: \né', max_size=6)
_JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**20), 10**20) | _TEXT_STRATEGY,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(_TEXT_STRATEGY | st.just("_part"), inner, max_size=3),
    max_leaves=6,
)
# Inputs that JSON parsers tend to handle differently.
_EDGE_CASE_LITERALS = [
    "NaN",
    "-Infinity",
    "1e999",
    "01",
    "1.",
    "9" * 1200,
    '"\\ud800"',
    '"\t"',
    '"\\x"',
    "[1,]",
    "{[]: 1}",
]
_EDGE_CASE_LITERALS += [
    '{"k": 1, "k": 2}',
    '1, "amount": 2',
    "[}",
    "[",
    "]",
    "1 2",
    "[] []",
    '"',
    "",
    "9223372036854775807.5",
]
_RAW_JSON_STRATEGY = st.sampled_from(_EDGE_CASE_LITERALS) | _JSON_VALUE_STRATEGY.map(
    json.dumps
)


def _make_lines_df(spark, lines):
    return frame(
        spark,
        "bet_lines",
        [{"line_id": n, "shard": 1, "line": text} for n, text in enumerate(lines)],
    )


def _build_json_object(record: dict, **raw_overrides: str) -> str:
    fields = {key: json.dumps(value) for key, value in record.items()} | raw_overrides
    return "{" + ", ".join(f'"{key}": {text}' for key, text in fields.items()) + "}"


def _nest_json(text: str, depth: int) -> str:
    return (
        '[{"a": ' * (depth // 2)
        + "[" * (depth % 2)
        + text
        + "]" * (depth % 2)
        + "}]" * (depth // 2)
    )


def _canonicalize(spark, texts) -> list:
    parsed_df = with_parsed_json(_make_lines_df(spark, texts), "line", "record")
    canonical_df = parsed_df.select(
        "line_id", *named_columns(json=canonical_json("record", "record"))
    )
    return [text for _, text in sorted(tuples(canonical_df))]


@_FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.tuples(st.sampled_from([*bet(), "extra"]), _RAW_JSON_STRATEGY),
        min_size=40,
        max_size=50,
    )
)
def test_bracket_padding_does_not_change_validation_result_or_values(spark, overrides):
    paddings = [
        '""',
        json.dumps("[" * 950),
        json.dumps('{["' * 3000),
        json.dumps([[]] * 1500),
        _nest_json("0", 1500),
    ]
    overrides = [
        *overrides,
        *(
            (key, raw)
            for key in ("amount", "createdTime", "extra")
            for raw in _EDGE_CASE_LITERALS
        ),
    ]
    lines = [
        _build_json_object(bet(), **{key: raw, "padding": padding})
        for key, raw in overrides
        for padding in paddings
    ]
    validated_df = validate_lines(_make_lines_df(spark, lines), "bets").select(
        "line_id", *bet(), "reason", "field"
    )
    outcomes = {(row[0] // len(paddings), *row[1:]) for row in tuples(validated_df)}
    assert len(outcomes) == len(overrides) and {row[-2] for row in outcomes} == {
        None,
        "malformed",
        "bad_value",
    }


@_FEW_LARGE_EXAMPLES
@given(st.lists(_RAW_JSON_STRATEGY, min_size=15, max_size=20))
def test_validation_and_serialization_are_independent_of_nesting_depth(
    spark, raw_values
):
    raw_values = [f'{{"a": {raw}}}' for raw in (*raw_values, *_EDGE_CASE_LITERALS)]
    depths = [0, *range(11 * MAX_PART_DEPTH - 4, 11 * MAX_PART_DEPTH + 1)]
    serialized = iter(
        _canonicalize(
            spark, [_nest_json(raw, depth) for raw in raw_values for depth in depths]
        )
    )
    for _ in raw_values:
        baseline = next(serialized)
        for depth in depths[1:]:
            assert next(serialized) == (
                baseline
                and _nest_json("@", depth).replace(" ", "").replace("@", baseline)
            )


def test_typed_fields_are_validated_at_and_beyond_parser_depth_limit(spark):
    depths = [*range(995, 1003), 30_000]
    lines = [
        _build_json_object(market(), **{key: _nest_json("0", n)})
        for key in ("groupSlugs", "volume", "other")
        for n in depths
    ]
    validated_df = validate_lines(_make_lines_df(spark, lines), "contracts").select(
        "reason", "field"
    )
    expected = [("bad_value", "groupSlugs"), ("bad_value", "volume"), (None, None)]
    assert_rows(validated_df, expected * len(depths))


def test_canonical_json_is_identical_for_equal_values(spark):
    equivalent_texts = [
        '{"b": [1, null], "a": "\\u00e9\\n"}',
        ' { "a":"é\\u000a" ,\t"b":[ 1,null ] } ',
    ]
    assert _canonicalize(spark, [*equivalent_texts, None]) == [
        '{"a":"é\\n","b":[1,null]}'
    ] * 2 + [None]


def test_classifies_syntax_errors(spark):
    cases = {
        " \t": "blank",
        '{"a": "}': "cut_off",
        '{"a": ["]"': "cut_off",
        '"\\"': "cut_off",
    }
    cases |= {
        "{} {}": "run_together",
        '{"a": "}{"},': "invalid",
        "{'a': 1}": "invalid",
        "[1]]": "invalid",
    }
    assert_rows(
        _make_lines_df(spark, cases).select(
            "line", *named_columns(problem=classify_syntax_error("line"))
        ),
        cases.items(),
    )


def test_extract_fields_distinguishes_absent_from_null_and_expands_wildcards(spark):
    nested_json = _nest_json("0", 2500).replace(" ", "")
    lines = [
        f'{{"a": null, "it\'s.odd": true, "grid": [[{{"x": 1.5}}, {{}}], 7, [{{"x": "2"}}]], "deep": {nested_json}}}',
        '{"A": 1, "grid": {"0": []}}',
        "[1]",
        '{"a": 1',
    ]
    fields = ["a", "a.b", '["it\'s.odd"]', "grid[*][*].x", "grid[1]", "deep"]
    absent_rows = [
        (1, field, field, "absent", None, None) for field in fields if "*" not in field
    ]
    assert_rows(
        extract_fields(_make_lines_df(spark, lines), fields).drop("shard"),
        [
            (0, "a", "a", "null", None, None),
            (0, "a.b", "a.b", "absent", None, None),
            (0, fields[2], fields[2], "boolean", None, "true"),
            (0, "grid[*][*].x", "grid[0][0].x", "number", 1.5, None),
            (0, "grid[*][*].x", "grid[0][1].x", "absent", None, None),
            (0, "grid[*][*].x", "grid[2][0].x", "string", None, "2"),
            (0, "grid[1]", "grid[1]", "number", 7.0, None),
            (0, "deep", "deep", "array", None, nested_json),
            *absent_rows,
        ],
    )


@pytest.mark.parametrize(
    "field", ["", "a..b", "a[", "a b", "a[-1]", "a'); --", "a" + ".a" * MAX_PART_DEPTH]
)
def test_invalid_field_path_is_rejected_before_execution(spark, field):
    with pytest.raises(ValueError, match="is not a path"):
        extract_fields(_make_lines_df(spark, []), [field])
