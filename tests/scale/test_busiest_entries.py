from __future__ import annotations

import pytest

from oddsloom.operators.joins import get_hot_dimension_rows, join_dimension
from oddsloom.session import get_broadcast_threshold
from tests.support import assert_rows, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def facts(spark):
    """Return a fact table in which key n (0 to 29) occurs 2n + 1 times. Key 27 is replaced with null."""
    return spark.range(0, 900, numPartitions=2).selectExpr(
        "id", "string(nullif(floor(sqrt(id)), 27)) AS k"
    )


@pytest.fixture
def dimension(spark):
    """Return a dimension table with key 29 missing, 28 duplicated, 27 replaced with null, and a null value for 26."""
    key_expr = "string(nullif(least(id, 28), 27)) AS k"
    return spark.range(0, 30, numPartitions=1).selectExpr(
        key_expr, "nullif(id, 26) AS v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_join_with_hot_keys_matches_equi_join(spark, facts, dimension, how):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "64b"}):
        hot_rows = get_hot_dimension_rows(facts, dimension, "k")
    assert_rows(hot_rows.select("v"), [(23,), (24,), (25,), (None,)])
    expected = facts.join(dimension, "k", how).selectExpr("id", "* EXCEPT (id)")
    assert_rows(
        join_dimension(facts, dimension, "k", how=how, busiest=hot_rows), expected
    )


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("10485760b", 10 << 20), ("1MB", 1 << 20), ("2k", 2048)],
)
def test_no_hot_rows_when_none_or_all_fit_broadcast_threshold(
    spark, facts, dimension, setting, size
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == size
        assert get_hot_dimension_rows(facts, dimension, "k") is None
