from __future__ import annotations

from oddsloom.churn.outcomes import with_realised_profit
from tests.support import NOW, shuffled_bytes


def test_bets_of_other_users_are_not_shuffled(spark, busy, all_bets):
    users = spark.range(3).selectExpr("md5(string(id)) AS userId", f"{NOW} AS anchor")
    with shuffled_bytes(spark) as shuffle_size:
        assert (
            with_realised_profit(users, busy.bets, busy.contracts)
            .filter("realised_profit = 1000")
            .count()
            == 3
        )
    assert shuffle_size() < all_bets / 2
