from __future__ import annotations

from oddsloom.churn.checks import _check_bets
from tests.support import NOW, shuffled_bytes


def test_bets_are_shuffled_only_for_duplicate_detection(spark, busy, all_bets):
    contracts = busy.contracts.selectExpr(
        "id", f"IF(id = md5('7'), {NOW}, 0) AS createdTime"
    ).filter("id <> md5('8')")
    with shuffled_bytes(spark) as duplicate_check_size:
        busy.bets.groupBy(*busy.bets.columns).count().filter("count > 1").collect()
    with shuffled_bytes(spark) as shuffle_size:
        failure_counts = {
            row.check_name: row.num_failed
            for row in _check_bets(busy.bets, contracts).collect()
        }
    assert (
        failure_counts["bet_before_market"]
        == failure_counts["bet_unknown_market"]
        == 100
        and sum(failure_counts.values()) == 200
    )
    assert shuffle_size() < duplicate_check_size() + all_bets / 4
