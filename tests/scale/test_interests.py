from __future__ import annotations

from oddsloom.topics.interests import build_tag_profiles
from tests.support import NOW, shuffled_bytes


def test_bets_before_the_window_are_not_shuffled(spark, busy, all_bets):
    anchors = spark.range(100).selectExpr(
        "md5(string(id)) AS userId", f"{NOW} AS anchor"
    )
    with shuffled_bytes(spark) as shuffle_size:
        assert (
            build_tag_profiles(busy.bets, busy.contracts, anchors, 7)
            .filter("num_markets = 100")
            .count()
            == 100
        )
    assert shuffle_size() < all_bets / 2
