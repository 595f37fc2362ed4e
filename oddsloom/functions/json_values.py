"""Strict JSON parsing and type checks, built on Spark's VARIANT type.

Unlike reading JSON with a schema, VARIANT distinguishes a missing key from an explicit null, and
a number from a quoted number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from oddsloom.functions.deep_json import (
    OPEN_STRING_PATTERN,
    split_nested_json,
    reassemble_json,
)
from oddsloom.functions.expressions import with_pushdown_barrier, named_columns
from oddsloom.functions.json_paths import value_at_path

WHITESPACE_PATTERN = r"[ \t\r\n]*"
NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Maps each JSON type to the prefixes of the Spark type names it can be parsed to.
_TYPE_PREFIXES = {
    "null": ("VOI",),
    "boolean": ("BOO",),
    "number": ("BIG", "DEC", "DOU"),
    "string": ("STR",),
    "array": ("ARR",),
    "object": ("OBJ",),
}
JSON_TYPES = tuple(_TYPE_PREFIXES)


def with_parsed_json(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Parse ``text_col`` into the VARIANT ``output_col``, which is null unless the text is exactly one JSON value.

    Regardless of size or depth, the text must be standard JSON with no duplicate keys in an object.
    If the session enables ``spark.sql.variant.allowDuplicateKeys``, the last occurrence of a key is used instead.
    For deeply nested values, ``output_col`` holds the top levels and the :func:`parts_column_name` column the rest.
    """
    result_sql = f"struct({_item('_final', 0)} AS value, {_item('_final', 2)} AS parts)"
    parsed_df = _with_parse_result(df, text_col, "_parsed", result_sql)
    return parsed_df.select(
        "*",
        *named_columns(
            {
                output_col: "_parsed.value",
                parts_column_name(output_col): "_parsed.parts",
            }
        ),
    ).drop("_parsed")


def with_wrapped_json(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Parse JSON like :func:`with_parsed_json`, but leave the value inside its wrapper array.

    Unwrapping costs nearly as much as parsing, so use this when only :func:`wrapped_member` is needed.
    """
    return _with_parse_result(df, text_col, output_col, "_final")


def wrapped_member(wrapped_col: str, path: str) -> str:
    """Return SQL for the value at a key or nested ``path`` in a column added by :func:`with_wrapped_json`."""
    return value_at_path(wrapped_col, path, root="$[0]")


def unwrap_json_columns(wrapped_col: str, output_col: str) -> list[Column]:
    """Return the two columns that :func:`with_parsed_json` would add. They are only evaluated if used."""
    return named_columns(
        {
            output_col: _item(wrapped_col, 0),
            parts_column_name(output_col): _item(wrapped_col, 2),
        }
    )


def _item(variant_array: str, index: int) -> str:
    return f"variant_get({variant_array}, '$[{index}]')"


def _with_parse_result(
    df: DataFrame, text_col: str, output_col: str, result_sql: str
) -> DataFrame:
    """Add ``result_sql``, an expression over the parsed array ``_final``, or null if the text is invalid.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as the
    first element of an array whose second element is the text's hash; trailing content displaces the hash. Only
    text that fails to parse is split into shallow parts and retried.
    """
    salted_df = df.select("*", *named_columns(_salt=f"xxhash64({text_col})"))
    first_pass_df = salted_df.select(
        "*",
        *named_columns(
            _listed=f"try_parse_json(concat('[', {text_col}, ',', _salt, ']'))"
        ),
    )
    fallback_sql = f"try_parse_json({split_nested_json(text_col, '_salt')})"
    parsed_df = first_pass_df.select(
        "*", *named_columns(_final=f"IF(_listed IS NULL, {fallback_sql}, _listed)")
    )
    no_trailing_content = "try_variant_get(_final, '$[1]', 'bigint') = _salt"
    return with_pushdown_barrier(
        parsed_df, output_col, f"IF({no_trailing_content}, {result_sql}, NULL)"
    ).drop("_salt", "_listed", "_final")


def parts_column_name(record_col: str) -> str:
    """Return the name of the column holding a deeply nested record's parts. The column is null for other records."""
    return f"{record_col}_parts"


def canonical_json(value: str, record_col: str) -> str:
    """Return SQL that serializes a VARIANT from ``record_col`` as single-line JSON with sorted keys, at any depth."""
    return reassemble_json(value, parts_column_name(record_col))


def classify_syntax_error(text: str) -> str:
    """Return SQL that classifies malformed JSON as ``blank``, ``cut_off``, ``run_together`` or ``invalid``."""
    masked_text = f"""regexp_replace({text}, r'(?s){OPEN_STRING_PATTERN}"', 's')"""
    return rf"""CASE WHEN {text} RLIKE r'\A{WHITESPACE_PATTERN}\z' THEN 'blank'
        WHEN NOT {text} RLIKE r'(?s)\A(?:[^"]++|{OPEN_STRING_PATTERN}")*+\z' THEN 'cut_off'
        WHEN regexp_count({masked_text}, r'[\[{{]') > regexp_count({masked_text}, r'[\]}}]') THEN 'cut_off'
        WHEN {masked_text} RLIKE r'[\]}}]{WHITESPACE_PATTERN}[\[{{]' THEN 'run_together'
        ELSE 'invalid' END"""


def starts_with_object(text: str) -> str:
    """Return SQL that checks whether JSON text starts with ``{``. Cheaper than checking the parsed value's type."""
    return rf"({text} RLIKE r'\A{WHITESPACE_PATTERN}\{{')"


def json_member(record: str, key: str) -> str:
    """Return SQL for the top-level value at ``key``, which is SQL null only if the key is missing."""
    return f"variant_get({record}, '$.{key}')"


def type_prefix(value: str) -> str:
    """Return SQL for the three-letter type prefix of a VARIANT, for use with :func:`prefix_matches_types`.

    Objects and arrays are detected by casting, since inferring their schema would traverse all nested values.
    """
    return f"""CASE WHEN try_variant_get({value}, '$', 'struct<>') IS NOT NULL THEN 'OBJ'
        WHEN try_variant_get({value}, '$', 'array<struct<>>') IS NOT NULL THEN 'ARR'
        ELSE substring(schema_of_variant({value}), 1, 3) END"""


def type_name(value: str) -> str:
    """Return SQL for the type of a VARIANT as one of ``JSON_TYPES``, or null if the value is missing."""
    map_entries = ", ".join(
        f"'{prefix}', '{name}'"
        for name, prefixes in _TYPE_PREFIXES.items()
        for prefix in prefixes
    )
    return f"map({map_entries})[{type_prefix(value)}]"


def num_keys(value: str) -> str:
    """Return SQL for the number of keys in a VARIANT object, or null for other types."""
    return (
        f"array_size(map_keys(try_variant_get({value}, '$', 'map<string, struct<>>')))"
    )


def prefix_matches_types(prefix: str, *json_types: str) -> str:
    """Return SQL that checks whether a :func:`type_prefix` result matches one of ``json_types``."""
    allowed_prefixes = ", ".join(
        f"'{code}'" for name in json_types for code in _TYPE_PREFIXES[name]
    )
    return f"({prefix} IN ({allowed_prefixes}))"


def has_type(value: str, *json_types: str) -> str:
    """Return SQL that checks whether a VARIANT has one of ``json_types``."""
    return prefix_matches_types(type_prefix(value), *json_types)


def string_member(record: str, key: str) -> str:
    """Return SQL for the top-level value at ``key`` if it is a JSON string, otherwise null."""
    value = json_member(record, key)
    return f"IF({has_type(value, 'string')}, CAST({value} AS STRING), NULL)"
