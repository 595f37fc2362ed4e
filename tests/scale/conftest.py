"""Synthetic tables with long random IDs, so that a full shuffle of the bets table shows up in shuffle metrics."""

from __future__ import annotations

import pytest

from oddsloom.functions.expressions import named_columns
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import History
from tests.support import (
    DAY,
    LARGE_TABLE_CONF,
    NOW,
    frame,
    market,
    settings,
    shuffled_bytes,
)


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="package")
def busy(spark) -> History:
    """Return a history where 100 users each bet once on each of 1,000 markets, in batches of 100 markets every 15 days."""
    bets_df = spark.range(0, 100_000, numPartitions=2).select(
        *named_columns(
            userId="md5(string(id % 100))",
            contractId="md5(string(id DIV 100))",
            amount="1D",
            outcome="'YES'",
        ),
        *named_columns(
            shares="2D", createdTime=f"{NOW - DAY} - id DIV 10000 * {15 * DAY}L - id"
        ),
    )
    contract_template_df = frame(
        spark, "contracts", [market(resolutionTime=NOW - 300 * DAY)]
    ).drop("id")
    contracts_df = (
        spark.range(1000)
        .selectExpr("md5(string(id)) AS id")
        .crossJoin(contract_template_df)
        .coalesce(1)
    )
    unordered_bets_df = bets_df.sortWithinPartitions(bets_df.createdTime * 7919 % 10007)
    return History(
        materialize(unordered_bets_df),
        materialize(contracts_df),
        frame(spark, "market_comments", []),
    )


@pytest.fixture(scope="package")
def all_bets(spark, busy) -> int:
    """Return the size in bytes of one full shuffle of the bets table."""
    with shuffled_bytes(spark) as get_shuffle_bytes:
        materialize(busy.bets.repartition(3, "createdTime"))
    return get_shuffle_bytes()
