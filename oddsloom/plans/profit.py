"""Jobs that compute users' profit and loss."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsloom import schemas
from oddsloom.functions.markets import IS_BINARY
from oddsloom.profit import positions, reports
from oddsloom.session import run_concurrently
from oddsloom.sources.scratch import resolve_output_dir
from oddsloom.sources.tables import Tables, write_table


def profits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's profit on each binary market. Fails on duplicate binary market ids."""
    tables = Tables(spark, data_dir)
    output_tables = Tables(spark, resolve_output_dir(spark, out_dir))
    positions.require_unique_markets(tables.contracts.filter(IS_BINARY))
    binary_profits = positions.compute_binary_profits(tables.bets, tables.contracts)
    return write_table(binary_profits, output_tables.path("profits"), schemas.PROFITS)


def multiple_choice_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the profit table to multiple-choice and free-response markets."""
    tables = Tables(spark, data_dir)
    return positions.compute_single_winner_profits(tables.bets, tables.contracts)


def split_market_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit on markets resolved to probabilities, which the profit table treats as zero payout."""
    tables = Tables(spark, data_dir)
    return positions.compute_split_profits(
        tables.bets, tables.contracts, tables.settlements
    )


def position_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each binary position into amount invested, sale proceeds, redemptions and payout."""
    tables = Tables(spark, data_dir)
    return positions.compute_cash_flows(tables.bets, tables.contracts)


def profits_integer_money(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write bets and markets with integer monetary columns, and report how truncation affects each profit."""
    tables = Tables(spark, data_dir)
    output_tables = Tables(spark, f"{resolve_output_dir(spark, out_dir)}/integer_money")
    run_concurrently(
        spark,
        *(
            partial(
                write_table,
                getattr(tables, name),
                output_tables.path(name),
                schemas.with_integer_money(schema),
            )
            for name, schema in {
                "bets": schemas.BETS,
                "contracts": schemas.CONTRACTS,
            }.items()
        ),
    )
    return positions.compute_truncation_effects(tables.bets, tables.contracts)


def user_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all traders by their total profit on settled binary markets."""
    tables = Tables(spark, data_dir)
    return reports.rank_traders(tables.bets, tables.contracts)


def market_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of profit and loss across the traders of each settled binary market."""
    tables = Tables(spark, data_dir)
    return reports.summarize_markets(tables.bets, tables.contracts)


def tag_profit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settled profit by topic tag and resolution month."""
    tables = Tables(spark, data_dir)
    return reports.compute_monthly_tag_profit(tables.bets, tables.contracts)


def realised_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's cumulative realised profit and drawdown."""
    tables = Tables(spark, data_dir)
    return reports.compute_profit_curves(tables.bets, tables.contracts)
