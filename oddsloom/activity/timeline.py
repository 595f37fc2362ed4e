"""Per-user bet timelines: sequence numbers, streaks and trading pace."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import IS_DATED_BET, IS_REDEMPTION
from oddsloom.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    period_index,
    whole_days,
)
from oddsloom.operators.joins import with_market_columns
from oddsloom.operators.running import (
    PRECEDING_ROWS_FRAME,
    over_clause,
    with_preceding_aggregates,
    with_trailing_aggregates,
)
from oddsloom.operators.spans import bet_spans, merge_spans

_BET_ORDER = ["createdTime", "contractId", "outcome", "amount", "shares"]

STREAK_DAYS = whole_days("end_time - start_time")


def sequence_bets(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return all dated bets sorted by user and time, with sequence number, preceding gap and market age.

    Ties are broken by input partition id, which is stable across reads and lets even a large number
    of identical bets be distributed over many tasks.
    """
    dated_bets = bets.filter(IS_DATED_BET).select(
        "userId", *_BET_ORDER, *named_columns(split="spark_partition_id()")
    )
    return with_preceding_aggregates(
        with_market_columns(
            dated_bets,
            contracts,
            "createdTime AS opened",
            how="left",
            busiest_in=dated_bets,
        ),
        ["userId"],
        [*_BET_ORDER, "split"],
        sums={"num_earlier": "1L"},
        maxima={"previous_time": "createdTime"},
        outline=dated_bets,
    ).select(
        "userId",
        *named_columns(bet_no="num_earlier + 1"),
        *_BET_ORDER,
        *named_columns(
            gap_ms="createdTime - previous_time", market_age_ms="createdTime - opened"
        ),
    )


def streaks(bets: DataFrame, max_gap_ms: int = DAY_MS) -> DataFrame:
    """Sessionize each user's bets into streaks with no gap longer than ``max_gap_ms``."""
    user_window = over_clause(["userId"], ["start_time"])
    return merge_spans(bet_spans(bets, max_gap_ms), max_gap_ms).select(
        "userId",
        *named_columns(streak_no=f"CAST(row_number() {user_window} AS BIGINT)"),
        "start_time",
        "end_time",
        "num_bets",
        *named_columns(
            streak_days=STREAK_DAYS, is_latest=f"lead(start_time) {user_window} IS NULL"
        ),
    )


def compute_trading_pace(bets: DataFrame) -> DataFrame:
    """Compute each user's trading frequency and active hours, excluding redemptions.

    Gaps and per-minute peaks are computed within time blocks and pre-aggregated by gap length
    before the shuffle by user. Only the first timestamp of each block keeps its own row, so that
    its gap can be computed from the end of the previous block.
    """
    trades = bets.filter(f"{IS_DATED_BET} AND NOT {IS_REDEMPTION}")
    timestamp_counts = trades.groupBy("userId", "createdTime").agg(
        *named_columns(bets="count(*)")
    )
    block_keys = ["userId", "block"]
    block_window = over_clause(
        block_keys,
        ["createdTime"],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    hour_of_day = f"CAST(pmod({period_index('createdTime', HOUR_MS)}, 24) AS INT)"
    gap_counts = (
        with_trailing_aggregates(
            timestamp_counts,
            ["userId"],
            "createdTime",
            MINUTE_MS - 1,
            sums={"minute_bets": "bets"},
        )
        .select(
            "*",
            *named_columns(
                gap=f"createdTime - lag(createdTime) {over_clause(block_keys, ['createdTime'])}",
                last_time=f"max(createdTime) {block_window}",
            ),
        )
        .groupBy(
            "userId",
            "gap",
            *named_columns(
                block_start="IF(gap IS NULL, createdTime, NULL)",
                block_end="IF(gap IS NULL, last_time, NULL)",
            ),
        )
        .agg(
            *named_columns(
                instants="count(*)",
                bets="sum(bets)",
                peak="max(minute_bets)",
                hours=f"bit_or(shiftleft(1, {hour_of_day}))",
            )
        )
    )
    cross_block_gap = f"block_start - max(block_end) {over_clause(['userId'], ['block_start'], PRECEDING_ROWS_FRAME)}"
    user_stats = (
        gap_counts.select(
            "*", *named_columns(pause=f"coalesce(gap, {cross_block_gap})")
        )
        # The first bet at each timestamp gets the gap; other bets at the same timestamp get a gap of zero.
        .selectExpr(
            "*", "stack(2, pause, instants, 0L, bets - instants) AS (waited, weight)"
        )
        .filter("weight > 0")
        .groupBy("userId")
        .agg(
            *named_columns(
                num_bets="sum(weight)",
                median_gap_ms="percentile(waited, 0.5D, weight)",
                peak_minute_bets="max(peak)",
                active_hours="CAST(bit_count(bit_or(hours)) AS BIGINT)",
            )
        )
    )
    bet_share = (user_stats.num_bets / trades.selectExpr("count(*)").scalar()).alias(
        "bet_share"
    )
    return user_stats.select(
        "userId",
        "num_bets",
        bet_share,
        "median_gap_ms",
        "peak_minute_bets",
        "active_hours",
    )
