"""Skew-resistant selection of the top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.operators.running import over_clause

_NUM_SALT_BUCKETS = 256


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], top: int
) -> DataFrame:
    """Return the first ``top`` rows of each group by ``order_by``, with a 1-based ``rank``.

    Each group is salted into buckets, so only the top rows of each bucket reach the task that does the final ranking.
    """

    def select_top_rows(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return input_df.select(
            *df.columns,
            *named_columns(rank=f"row_number() {over_clause(partition_by, order_by)}"),
        ).filter(f"rank <= {top}")

    salt_expr = f"pmod(xxhash64({', '.join(df.columns)}), {_NUM_SALT_BUCKETS})"
    return select_top_rows(
        select_top_rows(
            df.select("*", *named_columns(_heat=salt_expr)), [*keys, "_heat"]
        ),
        keys,
    )
