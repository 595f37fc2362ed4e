"""Profit per position. A position is all bets of one user on one market."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from oddsloom import schemas
from oddsloom.functions.expressions import named_columns, string_literals
from oddsloom.functions.markets import (
    BET_PAYOUT,
    IS_BINARY,
    IS_REDEMPTION,
    IS_SETTLED,
    RESOLVE_TIME,
)
from oddsloom.operators.joins import join_dimension, with_market_columns
from oddsloom.profit.lanes import LANE

POSITION_KEY = ("userId", "contractId")

# Market types in which one outcome wins and each of its shares pays one unit.
SINGLE_WINNER_TYPES = ("BINARY", "MULTIPLE_CHOICE", "FREE_RESPONSE")

# Any null amount makes the position's profit null; SUM alone would ignore it.
_PROFIT_SQL = f"IF(count(amount) = count(*), sum({BET_PAYOUT}) - sum(amount), NULL)"


class DuplicateMarketError(ValueError):
    """Raised when a market id is duplicated, which would double-count its bets."""


def require_unique_markets(contracts: DataFrame) -> None:
    """Raise :class:`DuplicateMarketError` if a market id occurs more than once."""
    duplicates = contracts.groupBy("id").count().filter("count > 1 AND id IS NOT NULL")
    num_duplicates, example_id = duplicates.selectExpr("count(*)", "min(id)").first()
    if num_duplicates:
        raise DuplicateMarketError(
            f"{num_duplicates} market ids are repeated, such as {example_id!r}"
        )


def _get_position_key(df: DataFrame) -> tuple[str, ...]:
    return (*POSITION_KEY, LANE) if LANE in df.columns else POSITION_KEY


def _join_market_columns(df: DataFrame, markets: DataFrame, *columns: str) -> DataFrame:
    """Join the market's ``columns`` to ``df``, which is not reshuffled if both sides come from ``MarketSalter``."""
    if LANE not in df.columns:
        return with_market_columns(df, markets, *columns)
    return df.join(
        markets.selectExpr("id AS contractId", LANE, *columns), ["contractId", LANE]
    )


def _group_by_position(
    bets: DataFrame, markets: DataFrame, **market_columns: str
) -> GroupedData:
    """Group the bets on ``markets`` by position, adding the narrow ``market_columns`` to the grouping key."""
    columns = [f"{sql} AS {name}" for name, sql in market_columns.items()]
    joined = _join_market_columns(
        bets.filter("userId IS NOT NULL"), markets, "resolution", *columns
    )
    return joined.groupBy(*_get_position_key(bets), *market_columns)


def compute_position_totals(bets: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the ``profit`` and ``lastBetTime`` of each position on ``markets``."""
    return _group_by_position(bets, markets).agg(
        *named_columns(profit=_PROFIT_SQL, lastBetTime="max(createdTime)")
    )


def compact_bets(bets: DataFrame) -> DataFrame:
    """Aggregate bets to one row per position and outcome, preserving profit however the market resolves."""
    amount_expr = "IF(count(amount) = count(*), sum(amount), NULL)"
    return (
        bets.dropna(subset=POSITION_KEY)
        .groupBy(*POSITION_KEY, "outcome")
        .agg(
            *named_columns(
                amount=amount_expr, shares="sum(shares)", createdTime="max(createdTime)"
            )
        )
    )


def merge_position_totals(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`compute_position_totals` into one row per position."""
    profit_expr = "IF(count(profit) = count(*), sum(profit), NULL)"
    return parts.groupBy(*_get_position_key(parts)).agg(
        *named_columns(profit=profit_expr, lastBetTime="max(lastBetTime)")
    )


def build_profit_rows(
    totals: DataFrame, markets: DataFrame, **extra_columns: str
) -> DataFrame:
    """Join the profit table's market columns and ``extra_columns`` to the output of :func:`compute_position_totals`.

    Tag lists can be long, so they are joined after aggregation rather than to every bet.
    """
    columns = {"groupSlugs": "groupSlugs", "resolveTime": RESOLVE_TIME, **extra_columns}
    enriched = _join_market_columns(
        totals, markets, *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    return enriched.select(*schemas.PROFITS.names, *extra_columns)


def compute_binary_profits(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the profit table: winning shares minus net amount paid, per position on a binary market.

    Only a market resolved to a specific outcome pays out, so the net stake on an open or cancelled
    market counts as a loss.
    """
    markets = contracts.filter(IS_BINARY)
    return build_profit_rows(compute_position_totals(bets, markets), markets)


def get_settled_positions(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the positions with a non-null ``profit`` on binary markets that were settled YES or NO."""
    markets = contracts.filter(f"{IS_BINARY} AND {IS_SETTLED}")
    return (
        _group_by_position(bets, markets, resolveTime=RESOLVE_TIME)
        .agg(*named_columns(profit=_PROFIT_SQL))
        .filter("profit IS NOT NULL")
    )


def compute_single_winner_profits(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the profit table for binary, multiple-choice and free-response markets.

    In the latter two, a bet's outcome is an answer number and the resolution is the winning answer's number.
    ``profit`` is calculated as in :func:`compute_binary_profits`, and ``settlement`` is the market's
    settlement status. ``realised_profit`` equals the profit if the market was ``decided``,
    0 if it was ``cancelled`` and refunded, and null if it is ``open`` or was ``split`` between
    outcomes. For split markets, see :func:`compute_split_profits`.
    """
    settlement_expr = """CASE WHEN isResolved IS NOT TRUE OR coalesce(resolution, '') = '' THEN 'open'
                         WHEN resolution = 'CANCEL' THEN 'cancelled'
                         WHEN resolution = 'MKT' THEN 'split'
                         ELSE 'decided' END"""
    realised_profit_expr = (
        "CASE settlement WHEN 'decided' THEN profit WHEN 'cancelled' THEN 0D END"
    )
    markets = contracts.filter(
        f"upper(outcomeType) IN ({string_literals(SINGLE_WINNER_TYPES)})"
    )
    totals = compute_position_totals(bets, markets)
    positions = build_profit_rows(
        totals, markets, market_type="upper(outcomeType)", settlement=settlement_expr
    )
    return positions.select("*", *named_columns(realised_profit=realised_profit_expr))


def compute_split_profits(
    bets: DataFrame, contracts: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Compute the ``payout`` and ``profit`` of each position on a market settled by probability (``MKT``).

    A share pays the latest non-null settlement probability for its outcome, or 0 if there is none. Both
    columns are null if the market has no probabilities at all; ``profit`` is also null if any amount is null.
    """
    latest_probabilities = (
        settlements.dropna()
        .groupBy("contractId", "outcome")
        .agg(*named_columns(probability="max_by(probability, settlement_id)"))
    )
    declared_markets = latest_probabilities.select(
        *named_columns(id="contractId", declared="true")
    ).distinct()
    markets = contracts.filter("isResolved AND resolution = 'MKT'").join(
        declared_markets, "id", "left"
    )
    market_bets = with_market_columns(
        bets.filter("userId IS NOT NULL"), markets, "declared"
    )
    payout_expr = "sum(IF(declared, shares * coalesce(probability, 0D), NULL))"
    return (
        join_dimension(
            market_bets, latest_probabilities, "contractId", "outcome", how="left"
        )
        .groupBy(*POSITION_KEY)
        .agg(
            *named_columns(
                payout=payout_expr,
                profit=f"IF(count(amount) = count(*), {payout_expr} - sum(amount), NULL)",
            )
        )
    )


def compute_cash_flows(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Break down each binary position into amount invested, sale proceeds, redemptions and payout."""
    return _group_by_position(bets, contracts.filter(IS_BINARY)).agg(
        *named_columns(
            num_bets="count(*)",
            invested=f"sum(IF(NOT {IS_REDEMPTION} AND amount > 0, amount, 0D))",
            sale_value=f"sum(IF(NOT {IS_REDEMPTION} AND amount < 0, -amount, 0D))",
            redeemed=f"sum(IF({IS_REDEMPTION} AND amount <> 0, -amount, 0D))",
            payout=f"sum({BET_PAYOUT})",
            profit=_PROFIT_SQL,
        )
    )


def compute_truncation_effects(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute binary profits with every amount truncated to an integer, and the resulting change in profit."""
    truncated_amount = "CAST(amount AS BIGINT)"
    truncated_bets = bets.select(
        "userId",
        "contractId",
        "outcome",
        "shares",
        *named_columns(lost=f"amount - {truncated_amount}", amount=truncated_amount),
    )
    return _group_by_position(truncated_bets, contracts.filter(IS_BINARY)).agg(
        *named_columns(
            profit=_PROFIT_SQL,
            profit_shift="IF(count(amount) = count(*), sum(lost), NULL)",
            num_cut="count_if(lost <> 0)",
        )
    )
