"""Per-user tag profiles, and the supply of markets in each user's top tag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.churn.cohort import prefilter_window_events
from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import DISTINCT_TAGS
from oddsloom.functions.times import days, in_lookback, whole_days
from oddsloom.operators.joins import join_dimension, with_market_columns
from oddsloom.operators.running import with_preceding_aggregates


def build_tag_profiles(
    bets: DataFrame, contracts: DataFrame, anchors: DataFrame, window_days: int = 30
) -> DataFrame:
    """Summarize the tag distribution and top tag of each user's markets in the window ending at their ``anchor``."""
    recent_markets = (
        join_dimension(
            prefilter_window_events(bets, anchors, window_days),
            anchors.select("userId", "anchor"),
            "userId",
        )
        .filter(in_lookback("createdTime", "anchor", window_days))
        .select("userId", "anchor", "contractId")
        .distinct()
    )
    # Append a null sentinel tag to every market, so the null group counts the user's total markets.
    tag_weights = (
        with_market_columns(
            recent_markets, contracts, f"array_append({DISTINCT_TAGS}, NULL) AS tags"
        )
        .select("userId", "anchor", *named_columns(tag="explode(tags)"))
        .groupBy("userId", "anchor", "tag")
        .agg(*named_columns(markets="count(*)", weight="nullif(count(tag), 0)"))
    )
    entropy_expr = "ln(sum(weight)) - sum(weight * ln(weight)) / sum(weight)"
    return tag_weights.groupBy("userId", "anchor").agg(
        *named_columns(
            num_markets="max(markets)",
            num_tags="count(tag)",
            tag_entropy=f"IF(count(tag) > 1, {entropy_expr}, 0D)",
            top_tag="min(IF(tag IS NULL, NULL, struct(-weight AS place, tag))).tag",
            top_tag_share="max(weight) / max(markets)",
        )
    )


def compute_tag_supply(
    profiles: DataFrame, contracts: DataFrame, new_days: int = 30
) -> DataFrame:
    """Count the open and the new markets in each user's ``top_tag`` as of their ``anchor``.

    Users without a top tag are omitted. To avoid joining users to markets, each tag gets one timeline of
    market events (opened, ended, no longer new), and each user takes its running totals at their anchor.
    """
    end_time_expr = "least(closeTime, IF(isResolved, resolutionTime, NULL))"
    events_expr = f"""stack(3,
        createdTime, 1, 1, createdTime,
        IF({end_time_expr} < createdTime, createdTime, {end_time_expr}), -1, 0, NULL,
        createdTime + {days(new_days)} + 1, 0, -1, NULL
    ) AS (instant, opens, freshens, created)"""
    market_deltas = (
        contracts.filter("createdTime IS NOT NULL")
        .selectExpr("groupSlugs", events_expr)
        .filter("instant IS NOT NULL")
        .select("*", *named_columns(top_tag=f"explode({DISTINCT_TAGS})"))
        .groupBy("top_tag", "instant")
        .agg(
            *named_columns(
                opens="sum(opens)", freshens="sum(freshens)", created="max(created)"
            )
        )
    )
    user_anchors = profiles.filter("top_tag IS NOT NULL").selectExpr(
        "userId", "top_tag", "anchor AS instant"
    )
    # Market deltas have a null userId, so they sort before user rows with the same timestamp.
    timeline = with_preceding_aggregates(
        market_deltas.unionByName(user_anchors, allowMissingColumns=True),
        ["top_tag"],
        ["instant", "userId"],
        sums={"num_open": "opens", "num_new": "freshens"},
        maxima={"newest": "created"},
    )
    return timeline.filter("userId IS NOT NULL").select(
        "userId",
        "top_tag",
        "num_open",
        "num_new",
        *named_columns(days_since_newest=whole_days("instant - newest")),
    )
