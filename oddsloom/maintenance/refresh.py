"""Incrementally refresh derived tables after their inputs change."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsloom.churn.features import build_feature_table
from oddsloom.functions.expressions import named_columns
from oddsloom.functions.markets import IS_BINARY, RESOLVE_TIME
from oddsloom.operators.joins import (
    join_dimension,
    prefilter_by_keys,
    with_market_columns,
)
from oddsloom.profit.positions import POSITION_KEY, compute_binary_profits
from oddsloom.sources.keyed import KeyedTable
from oddsloom.sources.scratch import materialize
from oddsloom.sources.stages import StageCheckpoints
from oddsloom.sources.tables import RECORD_KINDS, History, Tables, write_table
from oddsloom.study import StudyConfig


def with_market_change_flags(
    markets: DataFrame, previous_markets: DataFrame
) -> DataFrame:
    """Add ``changed`` and ``was_binary`` flags by comparing each market with its previous state.

    ``changed`` is true if the market is new or a field used by the profit table differs. Volume and liquidity
    are ignored because they change with every trade and don't require recomputing the whole market.
    """
    tracked_fields = f"struct({IS_BINARY} AS is_binary, resolution, groupSlugs, {RESOLVE_TIME} AS resolveTime)"
    return markets.join(
        previous_markets.select("id", *named_columns(previous=tracked_fields)),
        "id",
        "left",
    ).select(
        *markets.columns,
        *named_columns(
            changed=f"NOT previous <=> {tracked_fields}",
            was_binary="previous.is_binary",
        ),
    )


def refresh_profits(
    table: KeyedTable,
    bets: DataFrame,
    markets: DataFrame,
    new_bets: DataFrame,
    note: Mapping | None = None,
) -> None:
    """Recompute only the positions that have ``new_bets`` or belong to changed ``markets``.

    ``bets`` must already include the new bets, and ``markets`` must come from :func:`with_market_change_flags`.
    Both only need to cover the affected markets. Positions are recomputed from all their bets rather than
    adjusted by a delta, so the refresh is idempotent.
    """
    markets = materialize(markets)
    traded_positions = new_bets.select(
        *POSITION_KEY, *named_columns(traded="true")
    ).distinct()
    changed_ids = markets.filter("changed").selectExpr("id AS contractId")
    other_bets = prefilter_by_keys(bets, changed_ids, "contractId", how="left_anti")
    prefiltered_bets = prefilter_by_keys(bets, changed_ids, "contractId").unionByName(
        prefilter_by_keys(other_bets, new_bets, *POSITION_KEY)
    )
    candidate_bets = with_market_columns(
        prefiltered_bets, markets.filter(IS_BINARY), "changed"
    )
    affected_bets = join_dimension(
        candidate_bets, traded_positions, *POSITION_KEY, how="left"
    ).filter("changed OR traded")
    dropped_markets = markets.filter(f"was_binary AND ({IS_BINARY}) IS NOT TRUE")
    delete_candidates = prefilter_by_keys(
        bets.filter("userId IS NOT NULL"),
        dropped_markets.selectExpr("id AS contractId"),
        "contractId",
    )
    deletes = with_market_columns(delete_candidates, dropped_markets, how="left_semi")
    table.merge(compute_binary_profits(affected_bets, markets), deletes, note=note)


@dataclass(frozen=True)
class FeatureSnapshots:
    """Point-in-time snapshots of the feature table, each stored in its own ``as_of=DATE`` partition."""

    spark: SparkSession
    path: str

    def folder(self, as_of: date) -> str:
        """Return the partition path for the given snapshot date."""
        return f"{self.path}/as_of={as_of.isoformat()}"

    def take(self, history: History, study: StudyConfig) -> DataFrame:
        """Overwrite only the snapshot for the study's date and return the written rows."""
        snapshot = write_table(
            build_feature_table(history, study), self.folder(study.as_of)
        )
        StageCheckpoints(self.spark).depending_on(study).mark_finished(
            self.folder(study.as_of)
        )
        return snapshot

    def starting_point(self, tables: Tables, study: StudyConfig) -> DataFrame:
        """Return the snapshot that :meth:`take` wrote for this study config, or build one from ``tables``.

        A snapshot built from ``tables`` is reused only while their files and the study config are unchanged.
        """
        checkpoints = StageCheckpoints(self.spark).depending_on(study)
        snapshot_path = self.folder(study.as_of)
        if not checkpoints.is_finished(snapshot_path):
            checkpoints = checkpoints.reading(*map(tables.path, RECORD_KINDS))
        return checkpoints.table(
            snapshot_path, lambda: build_feature_table(tables.history, study)
        )
