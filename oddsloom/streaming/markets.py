"""Live tables of market profit and trading volume, over a stream of bets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import IS_BINARY, IS_REDEMPTION
from oddsloom.functions.times import HOUR_MS
from oddsloom.operators.joins import prefilter_by_keys
from oddsloom.operators.running import over_clause
from oddsloom.profit.lanes import LANE, MarketSalter
from oddsloom.profit.positions import (
    POSITION_KEY,
    build_profit_rows,
    merge_position_totals,
    compute_position_totals,
)
from oddsloom.schemas import DOUBLE, LONG, PROFITS, STRING, schema_of
from oddsloom.sources.batch_log import BatchLog
from oddsloom.sources.clustered import build_bucket_predicate
from oddsloom.sources.keyed import KeyedTable
from oddsloom.sources.scratch import cached
from oddsloom.streaming.base import LiveTable

# The hour is the leading key column, so a batch of recent bets reads only the recent part of each file.
_HOUR_KEY = ("hour_ms", "contractId")
_HOURLY_SUM_EXPRS = {
    "num_bets": "1L",
    "bought": "IF(amount > 0, amount, 0D)",
    "sold": "IF(amount < 0, -amount, 0D)",
}
_HOURLY_VOLUME_SCHEMA = schema_of(
    hour_ms=LONG, contractId=STRING, num_bets=LONG, bought=DOUBLE, sold=DOUBLE
)
_OUT_OF_RANGE_BETS_SCHEMA = schema_of(
    contractId=STRING, createdTime=LONG, amount=DOUBLE
)
# Spark stores timestamps as 64-bit microseconds, so values much beyond this range overflow.
_IN_TIMESTAMP_RANGE = "createdTime BETWEEN -9200000000000000 AND 9200000000000000"


class PositionProfits(LiveTable):
    """Incrementally maintain the profit per position, against a static table of markets.

    Profit is additive over bets, so each batch's profits are added to the stored totals. Running in batch
    mode keeps adaptive query execution, which stateful queries lack, available for the skewed market join.
    """

    def __init__(self, spark: SparkSession, folder: str, contracts: DataFrame) -> None:
        super().__init__(spark, folder)
        self.markets = contracts.filter(IS_BINARY)
        self.positions = KeyedTable(spark, f"{folder}/profits", PROFITS, POSITION_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        salter = MarketSalter(batch)
        bets = prefilter_by_keys(
            batch, self.markets.selectExpr("id AS contractId"), "contractId"
        )
        salted_markets = salter.markets(self.markets)
        partial_totals = compute_position_totals(salter.deal(bets), salted_markets)
        if self.positions.latest_version() is not None:
            partial_totals = self._with_stored(
                partial_totals.drop(LANE), batch, batch_id, salter
            )
        self.positions.merge(
            build_profit_rows(merge_position_totals(partial_totals), salted_markets),
            version=batch_id,
        )

    def _with_stored(
        self,
        batch_totals: DataFrame,
        batch: DataFrame,
        batch_id: int,
        salter: MarketSalter,
    ) -> DataFrame:
        """Union ``batch_totals`` with the latest stored totals of the same positions."""
        stored = prefilter_by_keys(
            self.positions.versions(batch_id, build_bucket_predicate(batch, "userId")),
            batch,
            *POSITION_KEY,
        )
        batch_totals = batch_totals.select(
            "*", *named_columns(_version=f"{batch_id}L", _deleted="false")
        )
        salted_totals = salter.deal(
            batch_totals.unionByName(stored.select(*batch_totals.columns))
        )
        next_version_expr = f"lead(_version) {over_clause(['contractId', LANE, 'userId'], ['_version'])}"
        return salted_totals.select(
            "*", *named_columns(following=next_version_expr)
        ).filter(f"{batch_id}L IN (_version, following) AND NOT _deleted")

    def read(self) -> DataFrame:
        return self.positions.read()


class HourlyVolume(LiveTable):
    """Aggregate trade count and volume per market and UTC hour. Late bets update their event-time hour.

    Each batch's totals are added to the stored totals, so the table is the only state. Bets whose time is
    outside the supported timestamp range go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = KeyedTable(
            spark, f"{folder}/hours", _HOURLY_VOLUME_SCHEMA, _HOUR_KEY
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", _OUT_OF_RANGE_BETS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            f"contractId IS NOT NULL AND createdTime IS NOT NULL AND NOT {IS_REDEMPTION}"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def aggregate_hourly(df: DataFrame) -> DataFrame:
            return df.groupBy(*_HOUR_KEY).agg(
                *named_columns({name: f"sum({name})" for name in _HOURLY_SUM_EXPRS})
            )

        self.quarantine.append(batch.filter(f"NOT {_IN_TIMESTAMP_RANGE}"), batch_id)
        hour_expr = f"createdTime - pmod(createdTime, {HOUR_MS})"
        bets = batch.filter(_IN_TIMESTAMP_RANGE).select(
            "contractId", *named_columns(_HOURLY_SUM_EXPRS, hour_ms=hour_expr)
        )
        with cached(aggregate_hourly(bets)) as batch_totals:
            stored = self.hours.read(
                before=batch_id, only=batch_totals.select(*_HOUR_KEY)
            )
            self.hours.merge(
                aggregate_hourly(batch_totals.unionByName(stored)), version=batch_id
            )

    def read(self) -> DataFrame:
        return self.hours.read().select(
            "contractId",
            *named_columns(hour_start="timestamp_millis(hour_ms)"),
            *_HOURLY_SUM_EXPRS,
        )
