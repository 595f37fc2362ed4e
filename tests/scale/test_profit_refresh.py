from __future__ import annotations

from oddsloom import schemas
from oddsloom.maintenance.refresh import refresh_profits, with_market_change_flags
from oddsloom.profit import lanes
from oddsloom.profit.positions import POSITION_KEY, compute_binary_profits
from oddsloom.sources.keyed import KeyedTable
from oddsloom.sources.tables import Tables
from tests.support import assert_rows, shuffled_bytes


def test_refresh_shuffles_only_affected_positions(spark, busy, all_bets, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schemas.PROFITS, POSITION_KEY)
    markets = with_market_change_flags(busy.contracts, busy.contracts)
    with shuffled_bytes(spark) as shuffle_size:
        refresh_profits(
            table, busy.bets, markets, busy.bets.filter("createdTime % 1000 = 0")
        )
    assert table.read().count() == 100 and shuffle_size() < all_bets / 2


def test_salting_hot_markets_does_not_change_profits(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(lanes, "ROWS_PER_LANE", 5)
    tables = Tables(spark, awkward_dir)
    salter = lanes.MarketSalter(tables.bets)
    salted_markets = salter.markets(tables.contracts)
    assert salted_markets.count() > 2 * tables.contracts.count()
    assert_rows(
        compute_binary_profits(salter.deal(tables.bets), salted_markets),
        compute_binary_profits(tables.bets, tables.contracts),
    )
