"""Profile the keys and JSON types of raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.json_values import (
    JSON_TYPES,
    starts_with_object,
    prefix_matches_types,
    type_prefix,
    with_parsed_json,
)
from oddsloom.operators.joins import join_dimension
from oddsloom.sources.scratch import materialize


def profile_fields(lines: DataFrame) -> DataFrame:
    """For each ``kind`` and top-level key, count the objects missing the key and those with each JSON type."""
    entries_sql = "map_entries(CAST(record AS MAP<STRING, VARIANT>))"
    # Append one null entry per object so that the same pass also counts the objects.
    counts_df = materialize(
        with_parsed_json(lines.filter(starts_with_object("line")), "line", "record")
        .filter("record IS NOT NULL")
        .selectExpr(
            "kind", f"inline(array_append({entries_sql}, NULL)) AS (field, value)"
        )
        .groupBy("kind", "field", *named_columns(prefix=type_prefix("value")))
        .agg(*named_columns(n="count(*)"))
    )
    object_counts_df = counts_df.filter("field IS NULL").select(
        "kind", *named_columns(num_objects="n")
    )
    type_count_exprs = {
        f"num_{name}": f"sum(IF({prefix_matches_types('prefix', name)}, n, 0))"
        for name in JSON_TYPES
    }
    return (
        join_dimension(counts_df.filter("field IS NOT NULL"), object_counts_df, "kind")
        .groupBy("kind", "field")
        .agg(*named_columns(num_absent="max(num_objects) - sum(n)", **type_count_exprs))
    )
