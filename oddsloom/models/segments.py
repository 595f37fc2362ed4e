"""User segmentation by k-means clustering of log-transformed activity counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns
from oddsloom.models.layout import repartition_deterministically
from oddsloom.operators.joins import join_dimension
from oddsloom.operators.running import over_clause
from oddsloom.sources.scratch import materialize

_MAX_ITERATIONS = 1000
_MAX_STARTS = 20
# Centroid shifts below this are only floating-point noise.
_CONVERGENCE_TOLERANCE = 1e-9


def segment_users(
    users: DataFrame, columns: Sequence[str], num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add ``segment``, numbered by descending size, and the ``distance`` to the segment's centroid.

    Users with identical counts are clustered as one weighted point.
    """
    point_expr = f"array({', '.join(f'log1p({name})' for name in columns)})"
    user_points = users.select(
        "*",
        *named_columns(
            point=point_expr, point_id=f"concat_ws(',', {', '.join(columns)})"
        ),
    )
    points = user_points.groupBy("point_id", "point").agg(
        *named_columns(weight="count(*)")
    )
    clustered = _cluster_points(points, num_segments, seed)

    centroid_coords = ", ".join(
        f"sum(weight * point[{axis}]) / sum(weight)" for axis in range(len(columns))
    )
    segments = (
        clustered.groupBy("cluster")
        .agg(*named_columns(size="sum(weight)", centre=f"array({centroid_coords})"))
        .select(
            "*",
            *named_columns(
                segment=f"row_number() {over_clause([], ['size DESC', 'cluster'])} - 1"
            ),
        )
    )
    squared_distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(columns))
    )
    assignments = clustered.join(F.broadcast(segments), "cluster").select(
        "point_id", "segment", *named_columns(distance=f"sqrt({squared_distance})")
    )
    return join_dimension(user_points, assignments, "point_id", how="left").select(
        *users.columns, "segment", "distance"
    )


def _cluster_points(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``cluster``, assigning distinct points to ``k`` non-empty clusters, or one each if there are fewer."""
    points, num_points = repartition_deterministically(points, "point_id")
    if num_points <= k:
        return points.select(
            "*", *named_columns(cluster=f"row_number() {over_clause([], ['point_id'])}")
        )
    features_df = points.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(
        k=k,
        weightCol="weight",
        predictionCol="cluster",
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    # MLlib does not recover a cluster left empty by a poor initialisation, so retry with a new seed.
    for attempt in range(_MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        clustered = materialize(model.transform(features_df).drop("features"))
        if clustered.select("cluster").distinct().count() == k:
            return clustered
    raise RuntimeError(
        f"k-means left a segment empty after each of {_MAX_STARTS} starts"
    )
