from __future__ import annotations

from oddsloom.sources.clustered import build_bucket_predicate


def test_large_key_set_omits_bucket_filter_but_keeps_range_filter(spark):
    keys_df = spark.range(50_000).selectExpr("string(id) AS k", "id AS day")
    assert (
        build_bucket_predicate(keys_df, "k", "day")
        == "true AND day BETWEEN 0L AND 49999L"
    )
    assert build_bucket_predicate(keys_df.limit(500), "k").startswith("_bucket IN")
