"""Window functions over groups that are too large for one task.

A SQL window processes each group in a single task. These operators split a group into blocks,
evaluate the window within each block, and exchange only partial aggregates between blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.times import HOUR_MS, period_index
from oddsloom.sources.scratch import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Blocks are assigned to tasks whole, so more blocks per task gives a more balanced load.
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 20


def over_clause(
    keys: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each row's group.

    Rows are grouped by the non-null columns ``keys`` (one global group if empty) and ordered by
    ``order_by``, ascending with nulls first. Each mapping goes from an output column name to the SQL
    expression to aggregate: ``sums`` (0 on the first row) and ``maxima`` (null on the first row)
    cover the preceding rows, and ``totals`` sums over the whole group.

    Blocks are range partitions, so they stay balanced under group skew, provided that few rows
    tie on all of ``keys`` and ``order_by``. The result is sorted by these columns.

    By default, ``df`` is shuffled and materialized to assign block IDs. To skip both steps, pass ``outline``: a
    table that is cheap to scan and has a similar distribution of ``keys`` and ``order_by``. It only affects how
    balanced the blocks are. ``df`` is then scanned more than once, so it must be deterministic.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    blocks, cross_block_rows = (
        _materialize_blocks(df, keys, order_by)
        if outline is None
        else _partition_blocks_by_sample(df, outline, keys, order_by)
    )
    block_keys = [*keys, "_block"]
    preceding_window = over_clause(block_keys, order_by, PRECEDING_ROWS_FRAME)
    within_blocks = blocks.sortWithinPartitions(*block_keys, *order_by).select(
        "*",
        *named_columns(
            {
                name: f"coalesce(sum({sql}) {preceding_window}, 0)"
                for name, sql in sums.items()
            }
        ),
        *named_columns(
            {name: f"max({sql}) {preceding_window}" for name, sql in maxima.items()}
        ),
        *named_columns(
            {
                name: f"sum({sql}) {over_clause(block_keys)}"
                for name, sql in totals.items()
            }
        ),
    )
    if cross_block_rows is None:
        return within_blocks.drop("_block")
    # Only a block's first and last groups can span blocks, so this broadcasts at most two rows per block.
    carry_over = F.broadcast(
        _cross_block_aggregates(cross_block_rows, keys, sums, maxima, totals)
    )
    return within_blocks.join(carry_over, block_keys, "left").select(
        *df.columns,
        *named_columns(
            {name: f"coalesce(_carried_{name}, 0) + {name}" for name in sums}
        ),
        *named_columns({name: f"greatest(_carried_{name}, {name})" for name in maxima}),
        *named_columns({name: f"coalesce(_carried_{name}, {name})" for name in totals}),
    )


def _materialize_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows partitioned by ``_block``, and the same rows unshuffled (None for a single block)."""
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).select(
            "*", *named_columns(_block="spark_partition_id()")
        )
    )
    # Each block is written by a separate task, so there is at least one file per block.
    num_blocks = max(len(blocks.inputFiles()), 1)
    return blocks.repartitionById(num_blocks, "_block"), (
        blocks if num_blocks > 1 else None
    )


def _partition_blocks_by_sample(
    df: DataFrame, outline: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows range-partitioned by ``keys`` and ``_block``, and the unshuffled rows of the split groups.

    Block boundaries are evenly spaced rows of a sample whose size depends only on the number of tasks. A row's
    block ID is the number of its group's boundaries at or before it, found by binary search.
    """
    sort_key = f"struct({', '.join(order_by)})"
    num_blocks = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * _BLOCKS_PER_TASK
    )
    sample_fraction = min(
        1.0, num_blocks * _SAMPLES_PER_BLOCK / max(outline.count(), 1)
    )
    boundaries = materialize(
        outline.sample(sample_fraction, seed=0)
        .select(
            *keys,
            *named_columns(
                _place=sort_key,
                _rank=f"row_number() {over_clause([], [*keys, *order_by])}",
            ),
        )
        .filter(f"_rank % {_SAMPLES_PER_BLOCK} = 0")
        .groupBy(*keys)
        .agg(*named_columns(_cuts="sort_array(collect_set(_place))"))
    )
    max_boundaries = boundaries.selectExpr("max(size(_cuts))").first()[0] or 1
    blocks = df.join(F.broadcast(boundaries), list(keys) or None, "left").select(
        "*", *named_columns(_block="0")
    )
    for power in reversed(range(max_boundaries.bit_length())):
        reached_boundary = f"get(_cuts, _block + {2**power - 1}) <= {sort_key}"
        blocks = blocks.withColumn(
            "_block", F.expr(f"_block + IF({reached_boundary}, {2**power}, 0)")
        )
    # Make the keys non-foldable: Spark drops constant keys from a window and reshuffles, losing the sort order.
    non_foldable = blocks.withColumns(
        {key: F.expr(f"IF(size(_cuts) = 0, NULL, {key})") for key in keys}
    )
    return non_foldable.drop("_cuts").repartitionByRange(
        *keys, "_block"
    ), blocks.filter("_cuts IS NOT NULL")


def _cross_block_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Compute the aggregates to carry over into each block, for groups that span multiple blocks."""
    per_block = blocks.groupBy(*keys, "_block").agg(
        *named_columns(
            {f"_own_{name}": f"sum({sql})" for name, sql in {**sums, **totals}.items()}
        ),
        *named_columns({f"_own_{name}": f"max({sql})" for name, sql in maxima.items()}),
    )
    preceding_window = over_clause(keys, ["_block"], PRECEDING_ROWS_FRAME)
    carry_over = per_block.select(
        *keys,
        "_block",
        *named_columns(
            {
                f"_carried_{name}": f"sum(_own_{name}) {preceding_window}"
                for name in sums
            }
        ),
        *named_columns(
            {
                f"_carried_{name}": f"max(_own_{name}) {preceding_window}"
                for name in maxima
            }
        ),
        *named_columns(
            {
                f"_carried_{name}": f"sum(_own_{name}) {over_clause(keys)}"
                for name in totals
            }
        ),
        *named_columns(_num_blocks=f"count(*) {over_clause(keys)}"),
    )
    return carry_over.filter("_num_blocks > 1").drop("_num_blocks")


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_ms: int,
    *,
    sums: Mapping[str, str],
    amounts: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-group aggregates over the trailing ``window_ms`` up to each row's time, both ends inclusive.

    ``sums`` maps output columns to integer SQL expressions to sum, and ``amounts`` to floating-point ones.
    ``latest`` maps output columns to a condition, and gives the last time in the window at which it holds.

    ``df`` must have at most one row per group and millisecond, which bounds the size of a time block.
    Rows near the end of a block are replicated into the next one. The result includes a ``block``
    column and is partitioned by ``keys`` and ``block``.

    Integer sums are the difference of two running sums, so the cost per row is independent of row
    density, whereas a sliding frame would re-aggregate the whole window for every row. For floats, that
    difference would lose small values in the window to rounding by large values outside it. ``amounts``
    therefore use window-sized periods, adding a prefix sum of the current period to a suffix sum of the previous one.
    """
    block_ms = max(HOUR_MS, 4 * window_ms)
    source_block = period_index(time_col, block_ms)
    target_blocks = f"explode(sequence({source_block}, {period_index(f'{time_col} + {window_ms}L', block_ms)}))"
    up_to_current, before_start = (
        over_clause(
            [*keys, "block"],
            [time_col],
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}",
        )
        for frame_end in ("CURRENT ROW", f"{window_ms + 1}L PRECEDING")
    )
    trailing_exprs = {
        name: f"coalesce(sum({sql}) {up_to_current}, 0) - coalesce(sum({sql}) {before_start}, 0)"
        for name, sql in sums.items()
    }
    for name, condition in (latest or {}).items():
        last_time = f"max(IF({condition}, {time_col}, NULL)) {up_to_current}"
        trailing_exprs[name] = (
            f"IF({last_time} >= {time_col} - {window_ms}L, {last_time}, NULL)"
        )
    exploded = df.select("*", *named_columns(block=target_blocks))
    if amounts:
        period = period_index(time_col, window_ms + 1)
        block_keys = [*keys, "block"]
        reverse_window = over_clause(
            block_keys,
            [f"{time_col} DESC"],
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {window_ms}L FOLLOWING",
        )
        exploded = exploded.repartition(*block_keys)
        for name, sql in amounts.items():
            prefix_sum, suffix_sum = (
                f"sum({sql}) {over_clause([*block_keys, period], [f'{time_col} {direction}'])}"
                for direction in ("ASC", "DESC")
            )
            partial_sums = f"struct({period} AS period, coalesce({prefix_sum}, 0) AS head, coalesce({suffix_sum}, 0) AS tail)"
            exploded = exploded.select("*", *named_columns({f"_{name}": partial_sums}))
            earliest = f"(last(_{name}) {reverse_window})"
            trailing_exprs[name] = (
                f"_{name}.head + IF({earliest}.period < {period}, {earliest}.tail, 0)"
            )
    return exploded.select(*df.columns, "block", *named_columns(trailing_exprs)).filter(
        f"block = {source_block}"
    )
