"""Deterministic partitioning of training data, so that seeded MLlib estimators are reproducible."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from oddsloom.sources.scratch import materialize

MAX_ROWS_PER_TASK = 100_000


def repartition_deterministically(
    df: DataFrame, *key_cols: str, rows_for_one_task: int = 5_000
) -> tuple[DataFrame, int]:
    """Repartition and sort ``df`` by its unique key ``key_cols``, and return it with its row count.

    MLlib's random draws depend on partition and row position. With only a fixed seed, the model would
    change whenever the file layout, the cluster size or a retried shuffle reorders the rows.

    Each training task sends fixed-size statistics, so the partition count and partition size both grow with
    the square root of the row count. Once partitions reach ``MAX_ROWS_PER_TASK``, only their number grows.
    """
    materialized_df = materialize(df)
    row_count = materialized_df.count()
    num_partitions = max(
        math.ceil(math.sqrt(row_count / rows_for_one_task)),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
        1,
    )
    return (
        materialized_df.repartition(num_partitions, *key_cols).sortWithinPartitions(
            *key_cols
        ),
        row_count,
    )
