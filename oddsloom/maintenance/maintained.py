"""Tables under one directory that are updated incrementally from deliveries. Each update builds on all earlier ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddsloom import schemas
from oddsloom.functions.markets import IS_BINARY
from oddsloom.ingest.records import RECORD_TYPES
from oddsloom.maintenance.exports import get_latest_records
from oddsloom.maintenance.monthly_bets import HISTORY_DELIVERY, MonthlyBetsTable
from oddsloom.maintenance.refresh import (
    FeatureSnapshots,
    refresh_profits,
    with_market_change_flags,
)
from oddsloom.maintenance.upserts import start_from, upsert
from oddsloom.operators.joins import prefilter_by_keys
from oddsloom.profit.lanes import MarketSalter
from oddsloom.profit.positions import (
    compute_binary_profits,
    compact_bets,
    require_unique_markets,
)
from oddsloom.session import run_concurrently
from oddsloom.sources.batch_log import BatchLog
from oddsloom.sources.clustered import build_bucket_predicate
from oddsloom.sources.keyed import KeyedTable
from oddsloom.sources.tables import History, Tables


@dataclass(frozen=True)
class MaintainedTables:
    """Bets, markets and comments under ``folder``, with the profits and features derived from them."""

    spark: SparkSession
    folder: str

    @property
    def bets(self) -> MonthlyBetsTable:
        """The bets table, containing both historical and delivered bets."""
        return MonthlyBetsTable(self.spark, f"{self.folder}/bets")

    @property
    def profits(self) -> KeyedTable:
        """The profit table. The market is the leading key column, since a market's positions change together."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/profits",
            schemas.PROFITS,
            ["contractId", "userId"],
        )

    @property
    def ledger(self) -> BatchLog:
        """The holdings added by each profit table version, keyed by market, so a refresh need not reread old bets."""
        return BatchLog(
            self.spark, f"{self.folder}/holdings", schemas.BETS, key="contractId"
        )

    @property
    def features(self) -> FeatureSnapshots:
        """The churn feature snapshots by date."""
        return FeatureSnapshots(self.spark, f"{self.folder}/churn_features")

    def states(self, kind: str) -> KeyedTable:
        """Return the table holding the latest state of each record in ``contracts`` or ``comments``."""
        return KeyedTable(
            self.spark, f"{self.folder}/{kind}", RECORD_TYPES[kind].schema, ["id"]
        )

    def history(self) -> History:
        """Return the current bets, contracts and comments."""
        return History(
            self.bets.read(),
            self.states("contracts").read(),
            self.states("comments").read(),
        )

    def start_from(self, tables: Tables, kind: str) -> None:
        """Run the initial load of one table from ``tables``, unless it is already initialized."""
        if kind == "bets":
            self.bets.start_from(tables.bets)
        else:
            start_from(
                self.states(kind),
                tables.contracts if kind == "contracts" else tables.comments.distinct(),
            )

    def take_in(self, incoming_df: DataFrame, kind: str) -> None:
        """Append or upsert the valid rows of an export. This operation is idempotent."""
        if kind == "bets":
            self.bets.append(incoming_df)
        else:
            upsert(self.states(kind), get_latest_records(incoming_df))

    def start_profits(self, tables: Tables) -> None:
        """Initialize the profit table from historical bets if needed. The markets table must be initialized first.

        The historical bets are read in place, and only during this initial load.
        """
        if self.profits.latest_version() is None:
            bets = (
                self.bets.read([HISTORY_DELIVERY])
                if HISTORY_DELIVERY in self.bets.loaded()
                else tables.bets
            )
            contracts = self.states("contracts").read(before=1)
            run_concurrently(
                self.spark,
                lambda: require_unique_markets(contracts.filter(IS_BINARY)),
                lambda: self.ledger.append(compact_bets(bets), 0),
            )
            binary_market_ids = contracts.filter(IS_BINARY).selectExpr(
                "id AS contractId"
            )
            holdings = prefilter_by_keys(
                self.ledger.written_in(0), binary_market_ids, "contractId"
            )
            salter = MarketSalter(self.ledger.written_in(0))
            profits = compute_binary_profits(
                salter.deal(holdings), salter.markets(contracts)
            )
            self.profits.merge(profits, note={"deliveries": [], "markets": 0})

    def update_profits(self) -> None:
        """Incrementally refresh the initialized profit table from the current bets and markets.

        Each version stores a checkpoint of the deliveries and market version it reflects, so nothing is missed
        after an interrupted run or when another job ingested the exports. Only data added since the checkpoint
        is read in full. Reads of the markets and the ledger are pruned to the affected buckets.
        """
        markets = self.states("contracts")
        last_checkpoint = self.profits.note()
        new_checkpoint = {
            "deliveries": self.bets.appended(),
            "markets": markets.latest_version(),
        }
        if last_checkpoint == new_checkpoint:
            return
        version = self.profits.latest_version() + 1
        new_bets = self.bets.read(
            [
                name
                for name in new_checkpoint["deliveries"]
                if name not in last_checkpoint["deliveries"]
            ]
        )
        updated_market_ids = markets.keys_written_after(last_checkpoint["markets"])
        buckets, _ = run_concurrently(
            self.spark,
            lambda: build_bucket_predicate(
                updated_market_ids.union(new_bets.select("contractId")), "id"
            ),
            lambda: self.ledger.append(compact_bets(new_bets), version),
        )
        flagged_markets = with_market_change_flags(
            markets.read(buckets=buckets),
            markets.read(last_checkpoint["markets"] + 1, buckets=buckets),
        )
        holdings = self.ledger.read_before(version + 1, buckets)
        refresh_profits(
            self.profits,
            holdings,
            flagged_markets,
            self.ledger.written_in(version),
            note=new_checkpoint,
        )
