"""Salted partitioning shared by all steps from bets to profit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns
from oddsloom.sources.scratch import materialize

LANE = "_lane"
ROWS_PER_LANE = 2_000
# Caps the broadcast at the top N markets. Any other market holds less than 1/N of the rows.
_BUSIEST_MARKETS = 10_000


class MarketSalter:
    """Salts each market by user, using a number of salt values (lanes) proportional to its ``bets`` count.

    All rows of a position share one salt value. Once partitioned, rows can be joined to the markets, grouped
    by position and joined again without another shuffle, while a skewed market still spreads over many tasks.
    """

    def __init__(self, bets: DataFrame) -> None:
        salt_counts = bets.groupBy(*named_columns(_market="contractId")).agg(
            *named_columns(_lanes=f"ceil(count(*) / {ROWS_PER_LANE})")
        )
        self._busy = materialize(
            salt_counts.filter("_lanes > 1")
            .orderBy(F.desc("_lanes"))
            .limit(_BUSIEST_MARKETS)
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Salt bets or positions and repartition them by market and salt."""
        return self._with_lane(
            rows, "contractId", "pmod(xxhash64(userId), {})"
        ).repartition("contractId", LANE)

    def markets(self, contracts: DataFrame) -> DataFrame:
        """Replicate each market row once per salt value."""
        return self._with_lane(contracts, "id", "explode(sequence(0L, {} - 1))")

    def _with_lane(self, rows: DataFrame, market: str, lane: str) -> DataFrame:
        joined = rows.join(
            F.broadcast(self._busy), F.expr(f"{market} = _market"), "left"
        )
        return joined.select(
            *rows.columns, *named_columns({LANE: lane.format("coalesce(_lanes, 1L)")})
        )
