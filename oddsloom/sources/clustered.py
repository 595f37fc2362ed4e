"""Hash-clustered Parquet layout that enables data skipping for key lookups, even when the keys are scattered.

Rows are clustered and sorted by a fine-grained hash *bucket* of their key, and written in small row groups. A
scan pushes down the buckets of the requested keys as an IN list. Parquet checks that list against each row
group's dictionary and reads only the matching row groups. The fraction of data read therefore grows gradually
with the number of keys, reaching a full table scan at thousands of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

from oddsloom.functions.expressions import named_columns
from oddsloom.schemas import INT, schema_of

NUM_BUCKETS = 1 << 16
BUCKET_SCHEMA = schema_of(_bucket=INT)
ROW_GROUP_ROWS = 8192
# A longer IN list prunes few row groups, and building the filter for each file costs more than reading the file.
MAX_LISTED_BUCKETS = 4096


def _bucket_expr(key: str) -> str:
    return f"int(xxhash64(string({key})) & {NUM_BUCKETS - 1})"


def build_clustered_writer(
    df: DataFrame, key: str, *sort_columns: str, folders: tuple[str, ...] = ()
) -> DataFrameWriter:
    """Return a writer that partitions ``df`` by ``folders`` and sorts by bucket, ``key`` and ``sort_columns``.

    Adaptive query execution coalesces small buckets into one task and splits a skewed one across several.
    """
    return (
        df.select("*", *named_columns(_bucket=_bucket_expr(key)))
        .hint("rebalance", *(folders or ["_bucket"]))
        .sortWithinPartitions(*folders, "_bucket", key, *sort_columns)
        .write.partitionBy(*folders)
        .option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
        .option("compression", "zstd")
    )


def build_bucket_predicate(keys: DataFrame, key: str, *range_columns: str) -> str:
    """Build a literal SQL predicate that matches every clustered row whose key is in column ``key`` of ``keys``.

    It also restricts ``range_columns``, which must be integers, to their min/max range in ``keys``. Applied before
    a join with ``keys``, it prunes most rows the join would drop, and eliminates the scan if ``keys`` is empty.
    """
    min_max_exprs = (f"struct(min({name}), max({name}))" for name in range_columns)
    buckets, *bounds = keys.selectExpr(
        f"collect_set({_bucket_expr(key)})", *min_max_exprs
    ).first()
    if not buckets or any(low is None for low, _ in bounds):
        return "false"
    range_filters = (
        f"{name} BETWEEN {low}L AND {high}L"
        for name, (low, high) in zip(range_columns, bounds, strict=True)
    )
    bucket_filter = (
        f"_bucket IN ({', '.join(map(str, buckets))})"
        if len(buckets) <= MAX_LISTED_BUCKETS
        else "true"
    )
    return " AND ".join([bucket_filter, *range_filters])
