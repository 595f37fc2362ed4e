"""Reports of settled profit by trader, market, topic and date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import (
    DISTINCT_TAGS,
    MONEY_DECIMALS,
    MONEY_EPSILON,
    UNRESOLVED_TIME,
)
from oddsloom.functions.times import utc_date, utc_month
from oddsloom.operators.joins import join_dimension, with_market_columns
from oddsloom.operators.ranks import quantile_of_ranks, value_ranks
from oddsloom.operators.running import over_clause
from oddsloom.profit.positions import POSITION_KEY, get_settled_positions
from oddsloom.sources.scratch import materialize

_IS_WIN = f"profit > {MONEY_EPSILON}"
_HAS_RESOLVE_TIME = f"resolveTime <> {UNRESOLVED_TIME}"


def rank_traders(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Summarize each trader's results on settled markets and rank by total profit. Ties share a rank."""
    aggregations = {
        "num_positions": "count(*)",
        "num_wins": f"count_if({_IS_WIN})",
        "num_losses": f"count_if(profit < -{MONEY_EPSILON})",
        "total_profit": "sum(profit)",
        "best_profit": "max(profit)",
        "worst_profit": "min(profit)",
    }
    traders = materialize(
        get_settled_positions(bets, contracts)
        .groupBy("userId")
        .agg(
            *named_columns(aggregations, score=f"round(sum(profit), {MONEY_DECIMALS})")
        )
    )
    ranks = value_ranks(traders, [], "score").select(
        "score", *named_columns(profit_rank="num_values - num_below - num_equal + 1")
    )
    return join_dimension(traders, ranks, "score", how="left").select(
        "userId", *aggregations, "profit_rank"
    )


def summarize_markets(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Summarize the distribution of gains and losses across the traders of each settled market."""
    positions = materialize(get_settled_positions(bets, contracts).drop("resolveTime"))
    profit_ranks = value_ranks(
        positions, ["contractId"], "profit", userId="min(userId)"
    )
    ranking_struct = (
        f"struct(-round(profit, {MONEY_DECIMALS}) AS place, userId, profit)"
    )
    return (
        profit_ranks.groupBy("contractId")
        .agg(
            *named_columns(
                num_traders="sum(num_equal)",
                num_winners=f"sum(IF({_IS_WIN}, num_equal, 0))",
                total_gain=f"sum(IF({_IS_WIN}, num_equal * profit, 0D))",
                net_profit="sum(num_equal * profit)",
                median_profit=quantile_of_ranks("profit", 0.5),
                best=f"min(IF({_IS_WIN}, {ranking_struct}, NULL))",
            )
        )
        .select(
            "*",
            *named_columns(
                top_user="best.userId", top_share="best.profit / nullif(total_gain, 0)"
            ),
        )
        .drop("best")
    )


def compute_monthly_tag_profit(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate settled profit by topic tag and resolution month. A position counts toward each of its tags."""
    positions = materialize(
        get_settled_positions(bets, contracts)
        .filter(_HAS_RESOLVE_TIME)
        .select(
            *POSITION_KEY,
            "profit",
            *named_columns(resolve_month=utc_month("resolveTime")),
        )
    )

    def explode_tags(df: DataFrame, *columns: str) -> DataFrame:
        tagged = with_market_columns(
            df, contracts, f"{DISTINCT_TAGS} AS tags", how="left"
        )
        return tagged.select(
            "resolve_month", *columns, *named_columns(tag="explode(tags)")
        )

    market_totals = positions.groupBy("contractId", "resolve_month").agg(
        *named_columns(positions="count(*)", profit="sum(profit)")
    )
    markets_by_tag = explode_tags(market_totals, "positions", "profit")
    traders_by_tag = explode_tags(positions, "userId").distinct()
    return (
        markets_by_tag.unionByName(traders_by_tag, allowMissingColumns=True)
        .groupBy("tag", "resolve_month")
        .agg(
            *named_columns(
                num_positions="sum(positions)",
                num_markets="count(positions)",
                num_users="count(userId)",
                total_profit="sum(profit)",
            )
        )
    )


def compute_profit_curves(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute each trader's cumulative realised profit, running peak and drawdown by date."""
    running_window = over_clause(["userId"], ["resolve_date"])
    return (
        get_settled_positions(bets, contracts)
        .filter(_HAS_RESOLVE_TIME)
        .groupBy("userId", *named_columns(resolve_date=utc_date("resolveTime")))
        .agg(*named_columns(day_profit="sum(profit)"))
        .select("*", *named_columns(running_profit=f"sum(day_profit) {running_window}"))
        .select(
            "*",
            *named_columns(
                peak_profit=f"greatest(0D, max(running_profit) {running_window})"
            ),
        )
        .select("*", *named_columns(drawdown="peak_profit - running_profit"))
    )
