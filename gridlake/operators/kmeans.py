"""Lloyd's k-means with caller-supplied initial centroids.

MLlib only supports randomised initialisation. Explicit initial centroids make the result
reproducible and never worse than the clustering they were derived from.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    transform,
)

Centroids = list[list[float]]


def compute_centroid(features: Sequence[str]) -> Column:
    """Return an aggregate expression for the mean of a group's points, aliased as `centre`."""
    return array(*(avg(feature) for feature in features)).alias("centre")


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    k: int,
    misplaced_share: float,
) -> DataFrame:
    """Add `cluster`, iterating until at most `misplaced_share` of the points would be reassigned.

    All `k` clusters are used, unless there are fewer distinct points. Each iteration runs one
    aggregation that returns a row per cluster.
    """
    prev_cluster = None
    while True:
        nearest = _nearest_centroid(features, centroids)
        cluster = nearest["cluster"]
        is_reassigned = lit(True) if prev_cluster is None else cluster != prev_cluster
        stats = sorted(
            points.groupBy(cluster.alias("cluster"))
            .agg(
                compute_centroid(features),
                count("*").alias("size"),
                count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        if len(stats) < k:
            farthest = _find_farthest_point(points, features, nearest["distance"])
            if farthest is None:
                return points.withColumn("cluster", cluster)
            prev_cluster, centroids = None, [
                *(centroids[row.cluster] for row in stats),
                farthest,
            ]
            continue
        reassigned_share = sum(row.moved for row in stats) / sum(
            row.size for row in stats
        )
        if prev_cluster is not None and reassigned_share <= misplaced_share:
            return points.withColumn("cluster", prev_cluster)
        prev_cluster, centroids = cluster, [row.centre for row in stats]


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and its index as `cluster`."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        squared_diffs = (
            F.pow(col(feature) - centroid[i], 2) for i, feature in enumerate(features)
        )
        return struct(
            reduce(add, squared_diffs).alias("distance"), index.alias("cluster")
        )

    return array_min(transform(lit(centroids), build_candidate))


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], distance: Column
) -> list[float] | None:
    """Return the farthest point to seed a new cluster, or None if every point is a centroid."""
    farthest = F.max(struct(distance, array(*features).alias("point")))
    return points.filter(distance > 0).agg(farthest["point"]).first()[0]
