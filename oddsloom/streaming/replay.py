"""Backfill a live table by replaying stored rows through its stream in several deliveries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.session import run_concurrently
from oddsloom.sources import files
from oddsloom.streaming.base import LiveTable

DEFAULT_NUM_DELIVERIES = 3


class ChangedInputError(ValueError):
    """Raised when already delivered rows were changed or removed, since a stream cannot retract them."""


@dataclass(frozen=True)
class Feed:
    """Rows to replay, and a SQL expression that assigns each a delivery number from 0 to ``count`` - 1."""

    rows: DataFrame
    delivery: str
    count: int


def build_unordered_feed(
    df: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> Feed:
    """Hash-partition rows into deliveries of similar size, ignoring event-time order."""
    return Feed(
        df, f"pmod(xxhash64({', '.join(df.columns)}), {num_deliveries})", num_deliveries
    )


def build_shard_feed(
    lines: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> Feed:
    """Range-partition lines into deliveries of complete shards, in ascending order."""
    min_shard, max_shard = lines.selectExpr(
        "coalesce(min(shard), 0)", "coalesce(max(shard), 0)"
    ).first()
    return Feed(
        lines,
        f"(shard - {min_shard}L) * {num_deliveries} DIV {max_shard - min_shard + 1}",
        num_deliveries,
    )


def replay(
    table: LiveTable,
    feeds: Sequence[Feed],
    combine: Callable[..., DataFrame] = lambda stream: stream,
) -> DataFrame:
    """Stream ``feeds`` into ``table`` one delivery at a time, and return the table's contents.

    ``combine`` merges the streams of several feeds into one. Each delivery restarts the query from its
    checkpoint. Rows delivered by an earlier replay are skipped, so an interrupted replay resumes and a rerun
    picks up only new rows. If delivered rows are missing from the input, :class:`ChangedInputError` is
    raised, since a corrected row would be counted twice.
    """
    spark = table.spark
    folders = [f"{table.folder}/replay/{index}" for index in range(len(feeds))]
    staging_tasks = (
        partial(_stage_feed, feed, folder)
        for feed, folder in zip(feeds, folders, strict=True)
    )
    stream = combine(*run_concurrently(spark, *staging_tasks))
    for delivery in range(max(feed.count for feed in feeds)):
        for folder in folders:
            staged_path = f"{folder}/waiting/delivery={delivery}"
            if files.exists(spark, staged_path):
                index = len(files.list_child_names(spark, f"{folder}/inbox"))
                files.move(spark, staged_path, f"{folder}/inbox/{index}")
        table.catch_up(stream)
    return table.read()


def _stage_feed(feed: Feed, folder: str) -> DataFrame:
    """Write a feed's undelivered rows to a staging directory, and return a stream over the feed's inbox."""
    spark = feed.rows.sparkSession
    inbox_path = f"{folder}/inbox"
    rows = feed.rows
    files.make_folder(spark, inbox_path)
    if files.list_child_names(spark, inbox_path):
        delivered = spark.read.schema(rows.schema).parquet(
            inbox_path, recursiveFileLookup=True
        )
        if num_missing := delivered.exceptAll(rows).count():
            raise ChangedInputError(
                f"the input lacks {num_missing} of the rows in {inbox_path}; replay it into a new folder"
            )
        rows = rows.exceptAll(delivered)
    writer = rows.select("*", *named_columns(delivery=feed.delivery)).write.partitionBy(
        "delivery"
    )
    writer.options(partitionOverwriteMode="static", compression="zstd").mode(
        "overwrite"
    ).parquet(f"{folder}/waiting")
    return spark.readStream.schema(feed.rows.schema).parquet(
        inbox_path, recursiveFileLookup=True
    )
