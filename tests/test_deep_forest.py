from __future__ import annotations

import numpy as np
import pytest

from oddsloom.models import deep_forest, evaluation, trees
from tests.support import assert_rows


def test_deep_forest_fits_training_data_is_deterministic_and_saves_branches_table(
    spark, tmp_path
):
    users_df = spark.range(1200).selectExpr(
        "string(id) AS userId", "'train' AS split", "id % 30 AS a", "id DIV 60 AS b"
    )
    users_df = users_df.selectExpr("*", "0 AS constant", "pmod(hash(a, b), 100) AS y")
    model, repartitioned_model = (
        trees.train_forest_regressor(df, "y", ["a", "b", "constant"], depth=30)
        for df in (users_df, users_df.repartition(3))
    )
    predictions_df = model.predict(users_df)
    assert (
        model.ensemble.crown.totalNumNodes
        < trees.FOREST_TREES << deep_forest.TOP_TREE_DEPTH + 1
    )
    assert evaluation.regression_errors(predictions_df).first().rmse < 7
    assert_rows(repartitioned_model.predict(users_df), predictions_df)
    importances = dict(model.importances())
    assert importances["constant"] == 0 and sum(importances.values()) == pytest.approx(
        1
    )
    model.save(str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/branches").select("tree").distinct().count()
        == trees.FOREST_TREES
    )


@pytest.mark.parametrize("spacing", [1, 500])
def test_best_split_matches_brute_force_search(spacing):
    rng = np.random.default_rng(0)
    node = rng.integers(4, size=80)
    code = spacing * rng.integers(9, size=80)
    weight = rng.integers(1, 4, 80)
    label = rng.random(80)
    node_weights = np.bincount(node, weight)
    residual = label - (np.bincount(node, weight * label) / node_weights)[node]

    def weighted_sse(mask: np.ndarray) -> float:
        return (
            weight[mask]
            @ (label[mask] - np.average(label[mask], weights=weight[mask])) ** 2
        )

    def split_gain(mask: np.ndarray, threshold: float) -> float:
        return (
            weighted_sse(mask)
            - weighted_sse(mask & (code <= threshold))
            - weighted_sse(mask & (code > threshold))
        )

    for node_id, (gain, threshold) in enumerate(
        deep_forest._find_best_splits(node, code, weight, residual, node_weights).T
    ):
        mask = node == node_id
        assert gain == pytest.approx(
            max(split_gain(mask, candidate) for candidate in np.unique(code[mask])[:-1])
        )
        assert gain == pytest.approx(split_gain(mask, threshold))
