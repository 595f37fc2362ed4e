from __future__ import annotations

from oddsloom.plans import live, live_sql
from oddsloom.sources import keyed
from tests.support import assert_rows, query, shuffled_bytes


def test_key_lookup_does_not_shuffle_other_rows_in_the_same_buckets(
    spark, busy, all_bets, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_SIFT_FROM_BYTES", 0)
    table = keyed.KeyedTable(
        spark, str(tmp_path), busy.bets.schema, ["userId", "contractId"]
    )
    table.merge(busy.bets)
    table.merge(busy.bets)
    expected = busy.bets.filter("contractId = md5('7')")
    with shuffled_bytes(spark) as shuffle_size:
        assert_rows(table.read(only=expected.select(*table.key)), expected)
    assert shuffle_size() < all_bets / 4


def test_user_activity_matches_reference_sql_when_all_reads_are_prefiltered(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "_SIFT_FROM_BYTES", 0)
    assert_rows(
        live.stream_user_activity(spark, awkward_dir),
        query(awkward_dir, live_sql.STREAM_USER_ACTIVITY),
    )
