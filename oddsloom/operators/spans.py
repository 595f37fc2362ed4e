"""Sessionization: group each user's bets into spans of activity separated by long gaps.

Bets are first aggregated map-side to one span per user and period. The number of rows per user
that reach the window functions is then bounded by the time range, regardless of trading volume.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import IS_DATED_BET
from oddsloom.functions.times import period_index
from oddsloom.operators.running import PRECEDING_ROWS_FRAME, over_clause
from oddsloom.schemas import LONG, STRING, schema_of

SPAN_SCHEMA = schema_of(userId=STRING, start_time=LONG, end_time=LONG, num_bets=LONG)

# Number of events a task buffers before aggregating them into spans.
MAX_BUFFERED_EVENTS = 1 << 19
# Event limit when coalescing input splits into one task, whose partial aggregates should still fit in memory.
MAX_EVENTS_PER_TASK = 1 << 24


def bet_spans(bets: DataFrame, max_gap_ms: int) -> DataFrame:
    """Aggregate bets to one span per user and ``max_gap_ms`` period, so that no span contains a longer gap."""
    return (
        bets.filter(IS_DATED_BET)
        .groupBy(
            "userId", *named_columns(period=period_index("createdTime", max_gap_ms))
        )
        .agg(
            *named_columns(
                start_time="min(createdTime)",
                end_time="max(createdTime)",
                num_bets="count(*)",
            )
        )
        .drop("period")
    )


def coalesce_events(
    events: DataFrame, max_events_per_task: int = MAX_EVENTS_PER_TASK
) -> DataFrame:
    """Coalesce ``events`` to one partition per core, or several if that would exceed ``max_events_per_task``.

    Each task of a partial aggregation emits every distinct key it sees. The more users and markets are active at once,
    the less often keys repeat within a split, so with one task per split the shuffle grows faster than the input.
    This runs a count first, so ``events`` should be a materialized table.
    """
    num_cores = events.sparkSession.sparkContext.defaultParallelism
    return events.coalesce(
        num_cores
        * max(math.ceil(events.count() / (num_cores * max_events_per_task)), 1)
    )


def partial_spans(
    events: DataFrame, held_events: int = MAX_BUFFERED_EVENTS
) -> DataFrame:
    """Pre-aggregate events by all columns but ``createdTime`` into ``start_time``, ``end_time`` and ``num_events``.

    There is no shuffle, so a key that appears in several tasks or buffer flushes yields several spans, which may overlap.
    Unlike with ``groupBy``, a downstream window partitioned by a subset of the keys then needs only one shuffle in total.
    """
    key_schema = events.drop("createdTime").schema
    output_schema = StructType(
        [*key_schema, *schema_of(start_time=LONG, end_time=LONG, num_events=LONG)]
    )

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(
            key_schema.names, use_threads=False
        )
        aggregated = grouped.aggregate(
            [("createdTime", agg_name) for agg_name in ("min", "max", "count")]
        )
        return aggregated.rename_columns(output_schema.names).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            num_buffered += len(batch)
            if num_buffered >= held_events:
                yield from aggregate_batches(buffer)
                buffer, num_buffered = [], 0
        if buffer:
            yield from aggregate_batches(buffer)

    return events.mapInArrow(aggregate_partition, output_schema)


def merge_spans(spans: DataFrame, max_gap_ms: int) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``max_gap_ms`` apart."""
    order_by = ["start_time", "end_time"]
    gap = f"start_time - max(end_time) {over_clause(['userId'], order_by, PRECEDING_ROWS_FRAME)}"
    return (
        spans.select(
            "*", *named_columns(opens=f"IF({gap} <= {max_gap_ms}L, NULL, start_time)")
        )
        .select(
            "*", *named_columns(run=f"max(opens) {over_clause(['userId'], order_by)}")
        )
        .groupBy("userId", "run")
        .agg(
            *named_columns(
                start_time="min(start_time)",
                end_time="max(end_time)",
                num_bets="sum(num_bets)",
            )
        )
        .drop("run")
    )
