"""Extract values from parsed JSON by paths such as ``fees.creatorFee``, ``answers[0]`` or ``fills[*].amount``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsloom.functions.deep_json import MAX_PART_DEPTH

_ARRAY_WILDCARD = "[*]"
# Keys containing non-word characters must use bracket notation with double quotes.
_PATH_SEGMENT_PATTERN = re.compile(r'\.\w+|\[(?:\d{1,9}|\*|"[^"?]+")\]')


def explode_json_paths(
    df: DataFrame, record_col: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per value matched by the paths ``fields`` in the VARIANT column ``record_col``.

    Adds the requested ``field``, the ``path`` with each ``[*]`` replaced by an index, and the VARIANT ``value``.
    A missing key gives SQL null, which is distinct from JSON null. ``[*]`` produces one row per array element
    and no rows for non-arrays. All fields are read in one pass, without a shuffle.
    """
    if not fields:
        raise ValueError("name at least one field")
    return df.selectExpr(
        "*",
        f"inline(concat({', '.join(_path_matches_sql(record_col, field) for field in fields)}))",
    )


def value_at_path(record: str, field: str, root: str = "$") -> str:
    """Return SQL for the VARIANT at path ``field``, relative to ``root`` in ``record``. ``[*]`` is not allowed."""
    segments = _split_path(field)
    if _ARRAY_WILDCARD in segments:
        raise ValueError(f"{field!r} may lead to several values")
    return f"variant_get({record}, {_hex_string_literal(root + ''.join(segments))})"


def _split_path(field: str) -> list[str]:
    normalized_path = field if field.startswith("[") else f".{field}"
    segments = _PATH_SEGMENT_PATTERN.findall(normalized_path)
    if "".join(segments) != normalized_path or len(segments) >= MAX_PART_DEPTH - 2:
        raise ValueError(
            f"{field!r} is not a path of fewer than {MAX_PART_DEPTH - 2} keys and indexes"
        )
    return segments


def _path_matches_sql(record: str, field: str) -> str:
    """Return SQL for an array of (field, path, value) structs, one per match of ``field``."""

    def build_matches(node: str, path: str, segments: list[str]) -> str:
        prefix = (
            segments[: segments.index(_ARRAY_WILDCARD)]
            if _ARRAY_WILDCARD in segments
            else segments
        )
        variant_path = _hex_string_literal(f"${''.join(prefix)}")
        path = f"concat({path}, {_hex_string_literal(''.join(prefix))})"
        if prefix == segments:
            output_path = path if field.startswith("[") else f"substring({path}, 2)"
            return f"array(struct({_hex_string_literal(field)} AS field, {output_path} AS path, variant_get({node}, {variant_path}) AS value))"
        item = f"_item{len(segments)}"
        index = f"_index{len(segments)}"
        items = f"coalesce(try_variant_get({node}, {variant_path}, 'array<variant>'), array())"
        item_matches = build_matches(
            item, f"concat({path}, '[', {index}, ']')", segments[len(prefix) + 1 :]
        )
        return f"flatten(transform({items}, ({item}, {index}) -> {item_matches}))"

    return build_matches(record, "''", _split_path(field))


def _hex_string_literal(text: str) -> str:
    """Encode any text as a SQL string literal. Unlike quoting, hex encoding does not depend on session settings."""
    return f"string(X'{text.encode().hex()}')"
