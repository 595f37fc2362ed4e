"""Rank rows with a distributed sort, keeping only rows with duplicate keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import find_run_starts
from oddsloom.sources.scratch import Materializer
from oddsloom.sources.tables import create_small_df

register_pickle_by_value(__name__)

MANY_PEERS = 10_000
_PARTITION_SHIFT = 36


def rank_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], store: Materializer
) -> DataFrame:
    """Replace the non-null bigint ``keys`` with their ``rank`` and drop rows whose key is unique.

    Ranks follow key order and may have gaps. ``peers`` is the number of rows that share a rank, capped at
    ``MANY_PEERS`` so that a task never buffers more than that many rows between batches.

    Requires one shuffle. Range partitioning also uses the non-key columns, so a skewed key is spread across
    many tasks. Only the first and last key of a partition can continue in another partition. These two
    boundary keys are collected from each partition and reconciled with a broadcast join.
    """
    payload_fields = [field for field in rows.schema if field.name not in keys]
    payload_columns = [field.name for field in payload_fields]
    boundary_columns = [f"edge_{key}" for key in keys]
    rank_fields = [
        StructField(name, LongType()) for name in ("rank", "peers", *boundary_columns)
    ]
    ranked = store(
        rows.repartitionByRange(*keys, *payload_columns)
        .sortWithinPartitions(*keys)
        .mapInArrow(
            partial(_rank_partition, keys=keys),
            StructType(payload_fields + rank_fields),
        )
    )
    boundary_counts = defaultdict(dict)
    for rank, peers, *key in (
        ranked.select("rank", "peers", *boundary_columns).dropna().collect()
    ):
        boundary_counts[tuple(key)][rank] = peers
    boundary_ranks = create_small_df(
        rows.sparkSession,
        [
            (rank, min(counts), min(sum(counts.values()), MANY_PEERS))
            for counts in boundary_counts.values()
            for rank in counts
        ],
        "rank bigint, whole_rank bigint, all_peers bigint",
    )
    return (
        ranked.join(F.broadcast(boundary_ranks), "rank", "left")
        .select(
            *payload_columns,
            *named_columns(
                rank="coalesce(whole_rank, rank)", peers="coalesce(all_peers, peers)"
            ),
        )
        .filter("peers > 1")
    )


def _rank_partition(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition, using the row number of each key's first row as its rank.

    The trailing rows of a batch are buffered because their key may continue in the next batch.
    """
    partition_offset = TaskContext.get().partitionId() << _PARTITION_SHIFT
    buffered = []
    next_row_number = partition_offset
    current_rank = partition_offset
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        rows = pa.concat_batches([*buffered, batch])
        key_arrays = [rows[key].to_numpy() for key in keys]
        run_starts = find_run_starts(*key_arrays)
        run_ranks = np.append(current_rank, next_row_number + run_starts[1:])
        run_lengths = np.diff(run_starts, append=len(rows))
        ranks = np.repeat(run_ranks, run_lengths)
        peers = np.repeat(
            np.minimum(
                np.diff(run_ranks, append=next_row_number + len(rows)), MANY_PEERS
            ),
            run_lengths,
        )
        is_boundary = np.zeros(len(rows), bool)
        is_boundary[0] = next_row_number == partition_offset
        is_boundary[-1] |= next_batch is None

        num_ready = (
            len(rows)
            if next_batch is None
            else max(run_starts[-1], len(rows) - MANY_PEERS)
        )
        output_indices = np.flatnonzero(((peers > 1) | is_boundary)[:num_ready])
        ranked = rows.drop_columns(keys).take(output_indices)
        ranked = ranked.append_column(
            "rank", pa.array(ranks[output_indices])
        ).append_column("peers", pa.array(peers[output_indices]))
        for key, column in zip(keys, key_arrays, strict=True):
            ranked = ranked.append_column(
                f"edge_{key}",
                pa.array(column[output_indices], mask=~is_boundary[output_indices]),
            )
        yield ranked
        buffered = [rows.slice(num_ready)]
        next_row_number = next_row_number + num_ready
        current_rank = ranks[-1]
