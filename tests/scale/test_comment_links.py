from __future__ import annotations

from oddsloom.operators import joins
from oddsloom.streaming.comments import CommentLinks, bets_and_comments
from tests.support import shuffled_bytes


def test_bets_without_nearby_comments_are_not_shuffled(spark, busy, all_bets, tmp_path):
    comments = busy.bets.filter("createdTime % 1000 = 0").selectExpr(
        "*", "string(createdTime) AS id"
    )
    table = CommentLinks(spark, str(tmp_path))
    with shuffled_bytes(spark) as shuffle_size:
        table.apply(bets_and_comments(busy.bets, comments), 0)
        table.apply(bets_and_comments(busy.bets, comments.limit(0)), 1)
    assert (
        table.read().filter("num_bets = 2").count() == 100
        and shuffle_size() < all_bets / 2
    )


def test_undersized_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 8)
    facts = spark.range(1000)
    keys_df = spark.range(0, 1000, 4)
    candidate_ids, rejected_ids = (
        [
            row.id
            for row in joins.prefilter_by_keys(facts, keys_df, "id", how=how).collect()
        ]
        for how in ("left_semi", "left_anti")
    )
    assert (
        set(range(0, 1000, 4)) < set(candidate_ids)
        and rejected_ids
        and sorted(candidate_ids + rejected_ids) == list(range(1000))
    )
