"""Random forests that are too deep to train level by level in MLlib.

MLlib sends a full histogram from every task for every node and keeps all nodes on the driver, and a deep tree
has about as many nodes as rows. MLlib therefore trains only the *top tree*, the first levels of each tree. Rows
are then shuffled by top-tree leaf, and the *subtrees* below those leaves are trained in parallel and kept in a table.
See Panda et al., "PLANET: massively parallel learning of tree ensembles with MapReduce" (2009).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.operators.running import with_preceding_aggregates
from oddsloom.sources.scratch import materialize
from oddsloom.sources.tables import create_small_df, write_table

register_pickle_by_value(__name__)

TOP_TREE_DEPTH = 6
# Top-tree leaves are grouped into partitions to amortize the UDF call overhead across small leaves.
_ROWS_PER_PART, _MIN_PARTS = 50_000, 4
# A node's children are at indices ``left`` and ``left + 1``. Leaves have ``left == 0``.
_NODE_DTYPE = np.dtype(
    [("value", "f8"), ("left", "i4"), ("feature", "i4"), ("cut", "i4")]
)


@dataclass(frozen=True)
class DeepForest:
    """A forest of MLlib top trees (``crown``) and subtrees (``branches``) that split at the bin ``edges``.

    ``impurity`` is the total sum of squares of the training labels around their mean.
    """

    crown: JavaModel
    edges: list[list[float]]
    parts: int
    branches: DataFrame
    impurity: float

    def with_mean(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the mean prediction of all trees for each row's ``features``."""
        df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        num_trees = self.crown.getNumTrees
        means = (
            _pack_rows(df, "_row", self.crown, self.edges, self.parts)
            .groupBy("tree", "part")
            .cogroup(self.branches.groupBy("tree", "part"))
            .applyInArrow(
                _make_subtree_predictor(_record_dtype(self.edges, "i8")),
                "block bigint, tree int, rows binary, values binary",
            )
            .groupBy("block")
            .applyInArrow(
                lambda predictions: _average_tree_predictions(predictions, num_trees),
                "_row bigint, _mean double",
            )
        )
        return (
            df.join(means, "_row").drop("_row").withColumnRenamed("_mean", output_col)
        )

    def importances(self) -> np.ndarray:
        """Return each feature's share of the total impurity decrease across top trees and subtrees."""
        gain_sums = ", ".join(
            f"sum(gains[{feature}])" for feature in range(len(self.edges))
        )
        remaining_impurity, subtree_gains = self.branches.selectExpr(
            "sum(impurity)", f"array({gain_sums})"
        ).first()
        top_tree_gain = max(
            self.impurity * self.crown.getNumTrees - remaining_impurity, 0
        )
        feature_gains = (
            top_tree_gain * self.crown.featureImportances.toArray() + subtree_gains
        )
        return feature_gains / (feature_gains.sum() or 1)

    def save(self, path: str) -> None:
        """Save the top trees in MLlib format, and the subtrees and their layout metadata as Parquet."""
        self.crown.write().overwrite().save(f"{path}/crown")
        write_table(self.branches, f"{path}/branches")
        schema = "edges array<array<double>>, parts int"
        write_table(
            create_small_df(
                self.branches.sparkSession, [(self.edges, self.parts)], schema
            ),
            f"{path}/layout",
        )


def deepen_forest(
    top_model: JavaModel, train_df: DataFrame, max_depth: int
) -> DeepForest:
    """Extend the trees of ``top_model`` to ``max_depth``.

    ``top_model`` must have been fitted on the ``features`` and ``label`` columns of ``train_df``. Each subtree
    is fitted on a bootstrap sample of the rows in its top-tree leaf. Splits minimize squared error, which is
    equivalent to minimizing Gini impurity for a 0/1 label.
    """
    row_count, impurity = train_df.selectExpr(
        "count(*)", "var_pop(label) * count(*)"
    ).first()
    edges = _bin_edges(train_df, top_model.getMaxBins())
    parts = max(math.ceil(row_count / _ROWS_PER_PART), _MIN_PARTS)
    max_features = {"all": len(edges), "sqrt": math.ceil(math.sqrt(len(edges)))}[
        top_model.getFeatureSubsetStrategy()
    ]
    record_dtype = _record_dtype(edges, "f8")
    subtree_depth = max_depth - top_model.getMaxDepth()
    seed = top_model.getSeed()
    subtrees = (
        _pack_rows(train_df, "label", top_model, edges, parts)
        .groupBy("tree", "part")
        .applyInArrow(
            lambda packed: _grow_subtrees(
                packed, record_dtype, subtree_depth, max_features, seed
            ),
            "tree bigint, part bigint, nodes binary, impurity double, gains array<double>",
        )
    )
    return DeepForest(top_model, edges, parts, materialize(subtrees), impurity)


def _bin_edges(df: DataFrame, max_bins: int) -> list[list[float]]:
    """Return the lower bound of every bin except the first, for each feature.

    Bins are sized by row count and distinct value count with equal weight, so a long tail doesn't end up in one bin.
    """
    values = df.select(
        F.posexplode(vector_to_array("features")).alias("feature", "value")
    )
    counts = values.groupBy("feature", "value").agg(*named_columns(n="count(*)"))
    ranked = with_preceding_aggregates(
        counts,
        ["feature"],
        ["value"],
        sums={"below": "n", "place": "1L"},
        totals={"total": "n", "places": "1L"},
    )
    bin_expr = f"IF(places <= {max_bins}, place, floor({max_bins} * (below / total + place / places) / 2))"
    lower_bounds = ranked.groupBy("feature", *named_columns(bin=bin_expr)).agg(
        *named_columns(start="min(value)")
    )
    bounds_by_feature = lower_bounds.groupBy("feature").agg(
        *named_columns(starts="sort_array(collect_list(start))")
    )
    return [row.starts[1:] for row in sorted(bounds_by_feature.collect())]


def _record_dtype(
    edges: Sequence[Sequence[float]], payload_dtype: str | np.dtype
) -> np.dtype:
    code_dtype = np.min_scalar_type(max(map(len, edges)))
    return np.dtype(
        [
            ("payload", payload_dtype),
            ("leaf", "u1"),
            ("codes", code_dtype, (len(edges),)),
        ]
    )


def _pack_rows(
    df: DataFrame,
    payload_col: str,
    top_model: JavaModel,
    edges: list[list[float]],
    parts: int,
) -> DataFrame:
    """Bin the features and serialize the rows into one binary value per Arrow batch, tree and partition."""
    with_leaves = top_model.transform(df, {top_model.leafCol: "_leaves"})
    arrays = with_leaves.select(
        payload_col,
        vector_to_array("features").alias("x"),
        vector_to_array("_leaves").alias("leaves"),
    )
    schema = "tree bigint, part bigint, block bigint, records binary"
    return arrays.mapInArrow(partial(_pack_blocks, edges=edges, parts=parts), schema)


def _pack_blocks(
    blocks: Iterator[pa.RecordBatch], edges: list[list[float]], parts: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch by tree and partition. The block ID is the first payload reinterpreted as int64."""
    for block in filter(len, blocks):
        payload = block[0].to_numpy()
        x, leaves = (
            block[name].flatten().to_numpy().reshape(len(block), -1)
            for name in ("x", "leaves")
        )
        records, block_id = np.zeros(
            len(block), _record_dtype(edges, payload.dtype)
        ), int(payload.view("i8")[0])
        records["payload"] = payload
        for feature, feature_edges in enumerate(edges):
            records["codes"][:, feature] = np.searchsorted(
                feature_edges, x[:, feature], "right"
            )
        for tree, leaf_ids in enumerate(leaves.T.astype(int)):
            records["leaf"], part_ids = leaf_ids, leaf_ids % parts
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "tree": tree,
                        "part": part,
                        "block": block_id,
                        "records": records.compress(part_ids == part).tobytes(),
                    }
                    for part in np.flatnonzero(np.bincount(part_ids)).tolist()
                ]
            )


def _grow_subtrees(
    packed: pa.Table,
    record_dtype: np.dtype,
    subtree_depth: int,
    max_features: int,
    seed: int,
) -> pa.Table:
    """Train one partition's subtrees level by level. Root indices match the top tree's leaf indices."""
    tree = packed["tree"][0].as_py()
    part = packed["part"][0].as_py()
    rng = np.random.default_rng([seed % (1 << 64), tree, part])
    records = np.frombuffer(b"".join(packed["records"].to_pylist()), record_dtype)
    records = records.take(
        np.lexsort([records["payload"], *records["codes"].T, records["leaf"]])
    )
    leaf_sizes = np.bincount(records["leaf"], minlength=1 << TOP_TREE_DEPTH)
    bootstrap_idx = (np.cumsum(leaf_sizes) - leaf_sizes)[
        records["leaf"]
    ] + rng.integers(leaf_sizes[records["leaf"]])
    sample_idx, weights = np.unique(bootstrap_idx, return_counts=True)
    node_ids, labels, codes = (
        records["leaf"][sample_idx].astype(int),
        records["payload"][sample_idx],
        records["codes"][sample_idx].T.copy(),
    )

    nodes_by_level = []
    num_nodes = len(leaf_sizes)
    feature_gains = np.zeros(len(codes))
    for level in range(subtree_depth + 1):
        nodes = np.zeros(num_nodes, _NODE_DTYPE)
        nodes_by_level.append(nodes)
        node_weights = np.bincount(node_ids, weights, num_nodes)
        nodes["value"] = np.bincount(
            node_ids, weights * labels, num_nodes
        ) / np.maximum(node_weights, 1)
        residuals = labels - nodes["value"][node_ids]
        if level == 0:
            impurity = float((weights * residuals**2).sum())
        if level == subtree_depth:
            break
        gains, thresholds = np.stack(
            [
                _find_best_splits(
                    node_ids, feature_codes, weights, residuals, node_weights
                )
                for feature_codes in codes
            ],
            axis=2,
        )
        # Sample candidate features for each node, preferring those that are not constant within it.
        candidates = np.argsort(rng.random(gains.shape) + (gains < 0), axis=1)[
            :, :max_features
        ]
        node_range = np.arange(num_nodes)
        best_feature = candidates[
            node_range, np.take_along_axis(gains, candidates, 1).argmax(axis=1)
        ]
        should_split = gains[node_range, best_feature] > 0
        if not should_split.any():
            break
        feature_gains += np.bincount(
            best_feature[should_split],
            gains[node_range, best_feature][should_split],
            len(feature_gains),
        )
        left_child = 2 * (np.cumsum(should_split) - 1)
        nodes["feature"], nodes["cut"] = (
            best_feature,
            thresholds[node_range, best_feature],
        )
        nodes["left"] = np.where(
            should_split, sum(map(len, nodes_by_level)) + left_child, 0
        )
        active_idx = np.flatnonzero(should_split[node_ids])
        node_ids, labels, weights = (
            node_ids[active_idx],
            labels[active_idx],
            weights[active_idx],
        )
        node_ids = left_child[node_ids] + (
            codes[best_feature[node_ids], active_idx] > nodes["cut"][node_ids]
        )
        codes, num_nodes = codes.take(active_idx, axis=1), 2 * int(should_split.sum())
    result = {
        "nodes": np.concatenate(nodes_by_level).tobytes(),
        "impurity": impurity,
        "gains": feature_gains.tolist(),
    }
    return pa.Table.from_pylist([{"tree": tree, "part": part, **result}])


def _find_best_splits(
    node_ids: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    node_weights: np.ndarray,
) -> np.ndarray:
    """Return the gain and threshold of each node's best split on one feature.

    The gain is the reduction in squared error, or -1 if the node can't be split on this feature.
    """
    num_bins = int(codes.max()) + 1
    keys = node_ids * num_bins + codes
    if len(node_weights) * num_bins <= 8 * len(keys):
        bin_weights = np.bincount(keys, weights)
        unique_keys = np.flatnonzero(bin_weights > 0)
        bin_weights = bin_weights[unique_keys]
        bin_sums = np.bincount(keys, weights * residuals)[unique_keys]
    else:
        unique_keys, keys = np.unique(keys, return_inverse=True)
        bin_weights = np.bincount(keys, weights)
        bin_sums = np.bincount(keys, weights * residuals)
    bin_nodes, bin_codes = np.divmod(unique_keys, num_bins)
    is_first_bin = np.diff(bin_nodes, prepend=-1) > 0
    first_bin_idx = np.flatnonzero(is_first_bin)[np.cumsum(is_first_bin) - 1]
    split_idx = np.flatnonzero(~is_first_bin[1:])

    def sum_left_of_split(values: np.ndarray) -> np.ndarray:
        cumulative = np.cumsum(values)
        return cumulative[split_idx] - (cumulative - values)[first_bin_idx[split_idx]]

    bin_nodes = bin_nodes[split_idx]
    left_weights = sum_left_of_split(bin_weights)
    gains = (
        sum_left_of_split(bin_sums) ** 2
        * node_weights[bin_nodes]
        / (left_weights * (node_weights[bin_nodes] - left_weights))
    )
    best_splits = np.full((2, len(node_weights)), -1.0)
    np.maximum.at(best_splits[0], bin_nodes, gains)
    is_best = gains == best_splits[0, bin_nodes]
    np.maximum.at(
        best_splits[1],
        bin_nodes[is_best],
        (bin_codes[split_idx[is_best]] + bin_codes[split_idx[is_best] + 1]) // 2.0,
    )
    return best_splits


def _make_subtree_predictor(record_dtype: np.dtype):
    """Return a function that traverses one partition's subtrees and outputs each packed row's leaf value."""

    def predict(packed: pa.Table, subtrees: pa.Table) -> pa.Table:
        nodes = np.frombuffer(subtrees["nodes"][0].as_py(), _NODE_DTYPE)
        row_ids, values = [], []
        for serialized in packed["records"]:
            records = np.frombuffer(serialized.as_py(), record_dtype)
            node_ids = records["leaf"].astype(int)
            active_idx = np.arange(len(records))
            while len(
                active_idx := active_idx[nodes["left"][node_ids[active_idx]] > 0]
            ):
                current_nodes = nodes.take(node_ids[active_idx])
                node_ids[active_idx] = current_nodes["left"] + (
                    records["codes"][active_idx, current_nodes["feature"]]
                    > current_nodes["cut"]
                )
            row_ids.append(records["payload"].tobytes())
            values.append(nodes["value"][node_ids].tobytes())
        predictions = {
            "rows": pa.array(row_ids, pa.binary()),
            "values": pa.array(values, pa.binary()),
        }
        return pa.table(
            {
                "block": packed["block"],
                "tree": packed["tree"].cast(pa.int32()),
                **predictions,
            }
        )

    return predict


def _average_tree_predictions(predictions: pa.Table, num_trees: int) -> pa.Table:
    """Average the predictions per row, summing in tree order so identical features get exactly equal means."""
    predictions = predictions.sort_by("tree")
    row_ids = np.frombuffer(b"".join(predictions["rows"].to_pylist()), "i8")
    values = np.frombuffer(b"".join(predictions["values"].to_pylist()), "f8")
    unique_ids, inverse_idx = np.unique(row_ids, return_inverse=True)
    return pa.table(
        {"_row": unique_ids, "_mean": np.bincount(inverse_idx, values) / num_trees}
    )
