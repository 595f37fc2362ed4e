from __future__ import annotations

from oddsloom.churn.outcomes import summarize_recent_resolutions
from tests.support import NOW, shuffled_bytes


def test_bets_on_markets_resolved_outside_all_windows_are_not_shuffled(
    spark, busy, all_bets
):
    anchors = spark.range(100).selectExpr(
        "md5(string(id)) AS userId", f"{NOW} AS anchor"
    )
    resolution_time_expr = f"IF(id = md5('7'), {NOW}, resolutionTime) AS resolutionTime"
    contracts = busy.contracts.selectExpr(
        "* EXCEPT (resolutionTime)", resolution_time_expr
    )
    with shuffled_bytes(spark) as shuffle_size:
        assert {
            row[1:]
            for row in summarize_recent_resolutions(
                busy.bets, contracts, anchors
            ).collect()
        } == {(1, 0, 1, 0)}
    assert shuffle_size() < all_bets / 4
