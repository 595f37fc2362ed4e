"""Bet outcomes and realised profit as of each user's last bet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import (
    IS_BINARY,
    IS_DATED_BET,
    IS_SETTLED,
    MONEY_DECIMALS,
    MONEY_EPSILON,
)
from oddsloom.functions.times import in_lookback
from oddsloom.operators.joins import (
    join_dimension,
    prefilter_by_keys,
    with_market_columns,
)
from oddsloom.operators.ranks import value_ranks
from oddsloom.profit.positions import get_settled_positions
from oddsloom.sources.scratch import materialize


def summarize_recent_resolutions(
    bets: DataFrame, contracts: DataFrame, anchors: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count, by outcome, the markets each user bet on that resolved in the window before their anchor.

    A market resolved as predicted if the user held more winning than losing shares.
    """
    min_anchor, max_anchor = anchors.selectExpr(
        "coalesce(min(anchor), 0)", "coalesce(max(anchor), 0)"
    ).first()
    in_any_window = f"{in_lookback('resolutionTime', f'{min_anchor}L', window_days)} AND resolutionTime <= {max_anchor}L"
    markets = contracts.filter(f"isResolved AND {in_any_window}")
    candidate_bets = prefilter_by_keys(
        bets.filter(IS_DATED_BET), markets.selectExpr("id AS contractId"), "contractId"
    )
    positions = (
        prefilter_by_keys(candidate_bets, anchors, "userId")
        .groupBy("userId", "contractId")
        .agg(
            *named_columns(
                net_yes="sum(CASE outcome WHEN 'YES' THEN shares WHEN 'NO' THEN -shares ELSE 0D END)"
            )
        )
    )
    resolved_positions = with_market_columns(
        positions,
        markets,
        "resolution",
        "resolutionTime",
        f"{IS_BINARY} AND {IS_SETTLED} AS two_sided",
    )
    net_winning_shares = "IF(two_sided, IF(resolution = 'YES', net_yes, -net_yes), 0D)"
    count_exprs = {
        "num_resolved": "count(*)",
        "num_cancelled": "count_if(cancelled)",
        "num_as_predicted": f"count_if(edge > {MONEY_EPSILON})",
        "num_against": f"count_if(edge < -{MONEY_EPSILON})",
    }
    user_counts = (
        join_dimension(resolved_positions, anchors.select("userId", "anchor"), "userId")
        .filter(
            f"{in_lookback('resolutionTime', 'anchor', window_days)} AND resolutionTime <= anchor"
        )
        .groupBy("userId", "contractId")
        .agg(
            *named_columns(
                edge=f"sum({net_winning_shares})",
                cancelled="bool_or(resolution = 'CANCEL')",
            )
        )
        .groupBy("userId")
        .agg(*named_columns(count_exprs))
    )
    return (
        anchors.select("userId")
        .join(user_counts, "userId", "left")
        .fillna(0, list(count_exprs))
    )


def with_realised_profit(
    users: DataFrame, bets: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Add ``realised_profit``: the profit on positions settled at or before the user's ``anchor``, null if none."""
    settled_market_ids = contracts.filter(f"{IS_BINARY} AND {IS_SETTLED}").selectExpr(
        "id AS contractId"
    )
    bets = prefilter_by_keys(
        prefilter_by_keys(bets, users, "userId"), settled_market_ids, "contractId"
    )
    user_profits = (
        join_dimension(
            get_settled_positions(bets, contracts),
            users.select("userId", "anchor"),
            "userId",
        )
        .filter("resolveTime BETWEEN 0 AND anchor")
        .groupBy("userId")
        .agg(*named_columns(realised_profit=f"round(sum(profit), {MONEY_DECIMALS})"))
    )
    return users.join(user_profits, "userId", "left")


def compute_inactivity_by_profit(users: DataFrame, num_groups: int = 10) -> DataFrame:
    """Compute the inactivity rate per ``realised_profit`` decile; users with null profit form decile 0.

    Users with equal profit always fall in the same decile.
    """
    users = materialize(users.select("inactive", "realised_profit"))
    ranked = value_ranks(
        users, [], "realised_profit", num_inactive="sum(inactive)"
    ).select(
        "*",
        *named_columns(
            decile=f"CAST(1 + {num_groups} * num_below DIV num_values AS INT)"
        ),
    )
    unranked = users.filter("realised_profit IS NULL").select(
        *named_columns(
            decile="0", num_equal="1L", num_inactive="CAST(inactive AS BIGINT)"
        )
    )
    return (
        ranked.unionByName(unranked, allowMissingColumns=True)
        .groupBy("decile")
        .agg(
            *named_columns(
                num_users="sum(num_equal)",
                num_inactive="sum(num_inactive)",
                inactive_rate="sum(num_inactive) / sum(num_equal)",
                min_profit="min(realised_profit)",
                max_profit="max(realised_profit)",
            )
        )
    )
