"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). In each step every
node merges into the member of its neighbourhood with the lowest hash, using a new hash seed per step. The
graph shrinks by a constant fraction per step on average, so even a long chain takes few steps, and no
node's adjacency list is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.expressions import named_columns
from oddsloom.operators.joins import join_dimension
from oddsloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each string ``node`` of the edges ``(a, b)`` with a representative node of its ``component``.

    Self-loops are ignored.
    """
    edges = materialize(edges.filter("a <> b").select("a", "b"))
    merge_maps: list[DataFrame] = []
    while not edges.isEmpty():
        merge_maps.append(materialize(_merge_targets(edges, step=len(merge_maps))))
        edges = materialize(_contract_edges(edges, merge_maps[-1]))

    labels = edges.select(*named_columns(node="a", component="b"))
    for merge_map in reversed(merge_maps):
        target_labels = labels.withColumnRenamed("node", "target")
        labels = join_dimension(merge_map, target_labels, "target", how="left").select(
            "node", *named_columns(component="coalesce(component, target)")
        )
    return labels


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(column: str) -> str:
        return f"struct(xxhash64({step}, {column}) AS hash, {column} AS name)"

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            *named_columns(
                target=f"least({sort_key('node')}, min({sort_key('neighbour')})).name"
            )
        )
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        targets = merge_map.select(
            *named_columns({endpoint: "node", f"new_{endpoint}": "target"})
        )
        edges = join_dimension(edges, targets, endpoint, how="left")
    return (
        edges.filter("new_a <> new_b")
        .select(*named_columns(a="least(new_a, new_b)", b="greatest(new_a, new_b)"))
        .distinct()
    )
