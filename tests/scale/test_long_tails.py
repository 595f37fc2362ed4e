from __future__ import annotations

from oddsloom.churn.outliers import transform_skewed_columns
from oddsloom.sources.scratch import materialize
from tests.support import settings, shuffled_bytes


def test_skewed_columns_are_transformed_without_shuffling_users(spark):
    column_exprs = ["md5(string(id)) AS userId", "id % 7 AS a", "id % 11 AS b"]
    users = materialize(
        spark.range(0, 50_000, numPartitions=2).selectExpr(*column_exprs)
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}
    ), shuffled_bytes(spark) as shuffle_size:
        assert transform_skewed_columns(users, ["a", "b"]).toArrow().num_rows == 100_000
    assert shuffle_size() < 20_000
