"""Extract raw record fields that are not in the typed tables, such as fees, fills and answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.json_paths import explode_json_paths
from oddsloom.functions.json_values import (
    canonical_json,
    starts_with_object,
    type_name,
    with_parsed_json,
)

ADDITIONAL_FIELDS = {
    "bets": (
        "id",
        "probBefore",
        "limitProb",
        "isRedemption",
        "fees.creatorFee",
        "fees.platformFee",
        "fills[*].amount",
        "fills[*].shares",
        "fills[*].timestamp",
    ),
    "contracts": ("question", "description", "answers[*].id", "answers[*].text"),
    "comments": ("text", "content.type", "content.content[*].type"),
}


def extract_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per value of ``fields`` in each ``line`` that is a JSON object, even if it fails validation.

    The other input columns are preserved, followed by ``field``, ``path`` and ``json_type``, which is
    ``absent`` for a missing key. ``number`` holds JSON numbers. ``text`` holds unescaped strings, as well as
    booleans, arrays and objects as canonical JSON, complete at any depth.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    objects_df = with_parsed_json(
        lines.filter(starts_with_object("line")), "line", "record"
    ).filter("record IS NOT NULL")
    text_sql = f"""CASE WHEN json_type = 'string' THEN CAST(value AS STRING)
                    WHEN json_type IN ('boolean', 'array', 'object') THEN {canonical_json("value", "record")} END"""
    return (
        explode_json_paths(objects_df, "record", fields)
        .select(
            "*", *named_columns(json_type=f"coalesce({type_name('value')}, 'absent')")
        )
        .select(
            *passthrough_cols,
            "field",
            "path",
            "json_type",
            *named_columns(
                number="IF(json_type = 'number', CAST(value AS DOUBLE), NULL)",
                text=text_sql,
            ),
        )
    )
