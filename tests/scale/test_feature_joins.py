from __future__ import annotations

import pytest

from oddsloom.plans import churn, churn_sql
from oddsloom.plans.catalog import JOBS
from oddsloom.sources.tables import Tables
from tests.support import assert_rows, query, settings, shuffled_bytes

FEATURE_BASED_JOBS = [
    "predictor_collinearity",
    "comment_value_frequencies",
    "class_balance",
    "feature_correlations",
    "outlier_report",
    "recency_curve",
    "ols_coefficients",
]


@pytest.fixture(scope="module")
def busy_dir(spark, busy, tmp_path_factory) -> str:
    tables = Tables(spark, str(tmp_path_factory.mktemp("busy")))
    bets = busy.bets.selectExpr(
        "* EXCEPT (contractId)", "md5(string(createdTime % 97)) AS contractId"
    )
    for table_name, df in {
        "bets": bets,
        "contracts": busy.contracts,
        "comments": busy.comments,
    }.items():
        df.write.parquet(tables.path(table_name))
    return tables.folder


@pytest.mark.parametrize("name", FEATURE_BASED_JOBS)
def test_bets_with_hot_user_and_market_keys_are_not_shuffled(
    spark, busy_dir, all_bets, name
):
    # The threshold is too low to broadcast all anchors or all markets, including their IDs.
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "3200b"}
    ), shuffled_bytes(spark) as shuffle_size:
        JOBS[name](spark, busy_dir).toArrow()
    assert shuffle_size() < all_bets / 10


def test_features_match_reference_sql_with_partial_broadcast(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "320b"}):
        assert_rows(
            churn.churn_features(spark, awkward_dir),
            query(awkward_dir, churn_sql.CHURN_FEATURES),
        )
