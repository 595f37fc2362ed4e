from __future__ import annotations

from oddsloom.maintenance.monthly_bets import MonthlyBetsTable
from oddsloom.sources import keyed
from tests.support import assert_rows, shuffled_bytes


def test_unchanged_rows_are_read_without_a_shuffle(
    spark, busy, all_bets, tmp_path, monkeypatch
):
    table = keyed.KeyedTable(
        spark,
        str(tmp_path),
        busy.bets.schema,
        ["contractId", "userId"],
        max_change_folders=3,
    )
    table.merge(busy.bets)
    for modulus in (200, 300, 500, 700):
        updates = busy.bets.filter(f"createdTime % {modulus} = 0").selectExpr(
            "* EXCEPT (amount)", f"{modulus}D AS amount"
        )
        table.merge(updates, deleted=busy.bets.filter(f"createdTime % {modulus} = 100"))
    expected = table.read().toArrow()
    monkeypatch.setattr(keyed, "_SIFT_FROM_BYTES", 0)
    with shuffled_bytes(spark) as shuffle_size:
        assert_rows(table.read(), expected)
    assert shuffle_size() < all_bets / 2


def test_initial_load_is_partitioned_by_month_without_a_shuffle(spark, busy, tmp_path):
    table = MonthlyBetsTable(spark, str(tmp_path))
    with shuffled_bytes(spark) as shuffle_size:
        table.start_from(busy.bets)
    assert shuffle_size() == 0 and table.read().count() == 100_000
