"""Compute one period of a proportionate-fair (Pfair) schedule, earliest deadline first, in pure Spark SQL.

A lane with s of a period's p slots has s subtasks, indexed by ``turn``. Subtask j is released at slot
floor(j p / s) and is due before slot ceil((j + 1) p / s). Every slot goes to the highest-priority pending subtask.

The rule is sequential, but the period can be split into ranges that are scheduled in parallel, because the
subtasks pending at the start of a range can be found without scheduling the earlier ranges:

1. No slot is ever idle, so the *backlog* after a slot is the number of released subtasks minus the elapsed slots.
2. A subtask can only stay pending through slots whose backlog has capacity for it. The minimum of those backlogs
   is its capacity limit (``room``).
3. Higher priorities run first, so the pending subtasks are the lowest-priority ones that fit within their limits.

The result is identical to the sequential schedule. A Spark task holds one range of slots and one subtask per lane.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsloom.functions.expressions import named_columns
from oddsloom.operators.running import over_clause, with_preceding_aggregates
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import create_small_df

SLOTS_PER_RANGE = 512
_EMPTY_SUBTASKS = "CAST(array() AS ARRAY<BIGINT>)"


def period_schedule(
    spark: SparkSession,
    shares: Sequence[int],
    num_slots: int | None = None,
    range_slots: int = SLOTS_PER_RANGE,
) -> DataFrame:
    """Return the ``period_slot`` assigned to each subtask, identified by ``lane`` and ``turn``.

    Lane i has ``shares[i]`` subtasks, and ties go to the lower lane index. There is one row per slot, limited
    to ``num_slots`` for a stream shorter than one period, and no rows if all shares are zero.
    ``range_slots`` affects only how the work is partitioned, not the result.
    """
    length = sum(shares) if num_slots is None else min(sum(shares), num_slots)
    subtasks = _build_subtasks(spark, shares).filter(f"release < {length}")
    slots = materialize(_compute_slot_backlog(subtasks, length, range_slots))
    ranges = (
        slots.groupBy("range_no")
        .agg(
            *named_columns(
                arrivals="sort_array(collect_list(struct(slot, arrivals))).arrivals"
            )
        )
        .join(
            _find_pending_at_range_starts(subtasks, slots, range_slots),
            "range_no",
            "left",
        )
        .repartition(spark.sparkContext.defaultParallelism)
    )
    ready_queue = "concat(so_far.waiting, arrived)"
    schedule_expr = f"""aggregate(
        arrivals,
        struct(coalesce(waiting, {_EMPTY_SUBTASKS}) AS waiting, {_EMPTY_SUBTASKS} AS served),
        (so_far, arrived) -> struct(
            array_remove({ready_queue}, array_min({ready_queue})) AS waiting,
            array_append(so_far.served, array_min({ready_queue})) AS served),
        so_far -> so_far.served)"""
    return materialize(
        ranges.selectExpr(
            "range_no", f"posexplode({schedule_expr}) AS (place, urgency)"
        )
        .join(subtasks, "urgency")
        .select(
            *named_columns(period_slot=f"range_no * {range_slots} + place"),
            "lane",
            "turn",
        )
    )


def _build_subtasks(spark: SparkSession, shares: Sequence[int]) -> DataFrame:
    """Return each subtask's ``release``, ``deadline`` and ``urgency``, a unique priority key (lowest runs first)."""
    period = sum(shares)
    return (
        create_small_df(spark, enumerate(shares), "lane int, share bigint")
        .filter("share > 0")
        .select("*", *named_columns(turn="explode(sequence(0L, share - 1))"))
        .select("*", *named_columns(release=f"turn * {period} div share"))
        .select(
            "*",
            *named_columns(deadline=f"((turn + 1) * {period} + share - 1) div share"),
        )
        .select("*", *named_columns(urgency=f"deadline * {len(shares)} + lane"))
    )


def _compute_slot_backlog(
    subtasks: DataFrame, length: int, range_slots: int
) -> DataFrame:
    """Return each slot's ``arrivals`` and ``room``, the minimum backlog from that slot to the end of its range."""
    arrivals_by_slot = subtasks.groupBy(*named_columns(slot="release")).agg(
        *named_columns(arrivals="collect_list(urgency)")
    )
    slots = (
        subtasks.sparkSession.range(length)
        .toDF("slot")
        .join(arrivals_by_slot, "slot", "left")
        .select(
            "slot",
            *named_columns(
                range_no=f"slot div {range_slots}",
                arrivals=f"coalesce(arrivals, {_EMPTY_SUBTASKS})",
            ),
        )
    )
    min_backlog = f"min(earlier + size(arrivals) - slot - 1) {over_clause(['range_no'], ['slot DESC'])}"
    with_prior_arrivals = with_preceding_aggregates(
        slots, [], ["slot"], sums={"earlier": "size(arrivals)"}
    )
    return with_prior_arrivals.select(*slots.columns, *named_columns(room=min_backlog))


def _find_pending_at_range_starts(
    subtasks: DataFrame, slots: DataFrame, range_slots: int
) -> DataFrame:
    """Return the subtasks ``waiting`` at the start of each range. At most one per lane spans a range boundary."""
    first_range = f"release div {range_slots} + 1"
    last_range = f"(deadline - 1) div {range_slots}"
    lowest_priority_expr = f"""aggregate(
        sort_array(collect_list(struct(room, urgency))),
        {_EMPTY_SUBTASKS},
        (waiting, turn) -> slice(sort_array(array_append(waiting, turn.urgency), false), 1, int(turn.room)))"""
    return (
        subtasks.filter(f"{first_range} <= {last_range}")
        .select(
            "urgency",
            "release",
            *named_columns(range_no=f"explode(sequence({first_range}, {last_range}))"),
        )
        .select(
            "*",
            *named_columns(slot=f"greatest(release, (range_no - 1) * {range_slots})"),
        )
        .join(slots.select("slot", "room"), "slot")
        .select(
            "range_no",
            "urgency",
            *named_columns(room=f"min(room) {over_clause(['urgency'], ['range_no'])}"),
        )
        .repartition(subtasks.sparkSession.sparkContext.defaultParallelism, "range_no")
        .groupBy("range_no")
        .agg(*named_columns(waiting=lowest_priority_expr))
    )
