from __future__ import annotations

from oddsloom.churn.cohort import prefilter_window_events, compute_user_anchors
from tests.support import DAY, NOW, shuffled_bytes


def test_anchors_are_computed_without_shuffling_bets(spark, busy, all_bets):
    with shuffled_bytes(spark) as shuffle_size:
        assert (
            compute_user_anchors(busy.bets, busy.contracts.filter("id > '05'")).count()
            == 100
        )
    assert shuffle_size() < all_bets / 4


def test_window_prefilter_has_no_false_negatives_with_outlier_anchors(spark):
    anchor_expr = f"CASE id WHEN 0 THEN 0 WHEN 1 THEN {2**62} ELSE {NOW} - id * {DAY // 2}L END AS anchor"
    anchors = spark.range(300).selectExpr("string(id) AS userId", anchor_expr)
    time_expr = f"{NOW} + (5 - id DIV 400) * {DAY}L AS createdTime"
    events = spark.range(120_000).selectExpr("string(id % 400) AS userId", time_expr)
    in_window = (
        events.join(anchors, "userId")
        .filter(f"createdTime >= anchor - {30 * DAY}")
        .drop("anchor")
    )
    candidates = prefilter_window_events(events, anchors, 30)
    assert (
        in_window.exceptAll(candidates).isEmpty()
        and candidates.count() < 1.25 * in_window.count()
    )
