"""Approximate metrics from mergeable, bounded-size sketches, for when exact counts are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsloom.activity.retention import ACTIVE_WINDOW_DAYS
from oddsloom.functions.expressions import double, double_array_literal, named_columns
from oddsloom.functions.markets import DISTINCT_TAGS, IS_DATED_BET
from oddsloom.functions.times import utc_date
from oddsloom.operators.joins import with_market_columns
from oddsloom.operators.running import over_clause
from oddsloom.sources.tables import History

# HyperLogLog with 2^15 registers: at most 32 kB per sketch, for a standard error of 0.6%.
HLL_PRECISION = 15
# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the frequent-items sketch has an error below 0.04% of the total row count.
MAX_TRACKED_ITEMS = 10_000


def daily_user_sketches(bets: DataFrame) -> DataFrame:
    """Return the bet count and a HyperLogLog sketch of users for each betting date."""
    return (
        bets.filter(IS_DATED_BET)
        .groupBy(*named_columns(bet_date=utc_date("createdTime")))
        .agg(*named_columns(num_bets="count(*)", users=_hll_sketch_sql("userId")))
    )


def _hll_sketch_sql(user_col: str) -> str:
    # Hash the id first, because the sketch ignores empty strings.
    return f"hll_sketch_agg(IF({user_col} IS NULL, NULL, xxhash64({user_col})), {HLL_PRECISION})"


def estimate_active_users(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate rolling and cumulative distinct users using only the output of :func:`daily_user_sketches`."""

    def estimate_distinct(start_offset: int | str) -> str:
        window = over_clause(
            [],
            ["unix_date(bet_date)"],
            f"RANGE BETWEEN {start_offset} PRECEDING AND CURRENT ROW",
        )
        return f"hll_sketch_estimate(hll_union_agg(users) {window})"

    estimates = {f"users_{n}": estimate_distinct(n - 1) for n in window_days}
    return sketches.select(
        "bet_date",
        "num_bets",
        *named_columns(estimates, users_to_date=estimate_distinct("UNBOUNDED")),
    )


def estimate_tag_audiences(history: History) -> DataFrame:
    """Estimate the distinct bettors, distinct commenters and their overlap across each tag's markets.

    Users are sketched once per market, so only the sketches are exploded by tag.
    """
    interactions = history.bets.selectExpr(
        "contractId AS id", "userId AS bettor"
    ).unionByName(
        history.comments.selectExpr("contractId AS id", "userId AS commenter"),
        allowMissingColumns=True,
    )
    market_sketches = interactions.groupBy("id").agg(
        *named_columns(
            bettors=_hll_sketch_sql("bettor"), commenters=_hll_sketch_sql("commenter")
        )
    )
    overlap = "num_bettors + num_commenters - hll_sketch_estimate(hll_union(bettors, commenters, true))"
    return (
        history.contracts.select("id", "groupSlugs")
        .join(market_sketches, "id", "left")
        .select(
            "bettors", "commenters", *named_columns(tag=f"explode({DISTINCT_TAGS})")
        )
        .groupBy("tag")
        .agg(
            *named_columns(
                num_markets="count(*)",
                bettors="hll_union_agg(bettors)",
                commenters="hll_union_agg(commenters)",
            )
        )
        .select(
            "*",
            *named_columns(
                num_bettors="hll_sketch_estimate(bettors)",
                num_commenters="hll_sketch_estimate(commenters)",
            ),
        )
        .select(
            "*",
            *named_columns(
                num_both=f"greatest(0, least(num_bettors, num_commenters, {overlap}))"
            ),
        )
        .drop("bettors", "commenters")
    )


def estimate_bet_quantiles(
    bets: DataFrame,
    contracts: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of the stake and of the market age at bet time, per market type."""
    typed_markets = contracts.filter("outcomeType IS NOT NULL")
    measures = {
        "stake": "IF(amount > 0, amount, NULL)",
        "market_age_ms": "CAST(createdTime - opened AS DOUBLE)",
    }
    fractions = double_array_literal(percentile / 100 for percentile in percentiles)
    summaries = ", ".join(
        f"struct('{name}' AS measure, count({expr}) AS n,"
        f" approx_percentile({expr}, {fractions}, {QUANTILE_ACCURACY}) AS estimates)"
        for name, expr in measures.items()
    )
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return (
        with_market_columns(
            bets,
            typed_markets,
            "upper(outcomeType) AS market_type",
            "createdTime AS opened",
        )
        .groupBy("market_type")
        .agg(*named_columns(summaries=f"array({summaries})"))
        .selectExpr("market_type", "inline(summaries)")
        .selectExpr("*", f"explode({percentile_map}) AS (pct, estimate)")
        .select("market_type", "measure", "pct", "n", "estimate")
    )


def estimate_heavy_hitters(bets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the users and markets with at least ``min_share`` of all bets, in a single pass.

    The threshold is set 25% below ``min_share`` so that sketch error causes no false negatives.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(1 / threshold)
    num_tracked = max(MAX_TRACKED_ITEMS, 50 * top_k)
    summaries = ", ".join(
        f"struct('{entity}' AS entity, count({column}) AS total_bets,"
        f" approx_top_k({column}, {top_k}, {num_tracked}) FILTER (WHERE {column} IS NOT NULL) AS top)"
        for entity, column in {"user": "userId", "market": "contractId"}.items()
    )
    return (
        bets.select(*named_columns(summaries=f"array({summaries})"))
        .selectExpr("inline(summaries)")
        .selectExpr(
            "entity", "inline(top) AS (entity_id, estimated_bets)", "total_bets"
        )
        .filter(f"estimated_bets >= {double(threshold)} * total_bets")
    )
