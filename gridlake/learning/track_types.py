"""Clustering of tracks into types by their measured speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, lit

from gridlake.entities import LAPS, SPEED_COLUMNS
from gridlake.functions.numbers import positive
from gridlake.operators.kmeans import Centroids, compute_centroid, kmeans
from gridlake.operators.ordered import row_number, with_running_aggregates
from gridlake.sources.silver import Silver, Source
from gridlake.storage.scratch import staged

_FEATURE_COLUMNS = tuple(f"avg_{speed}" for speed in SPEED_COLUMNS)


def race_speed_clusters(
    spark: SparkSession, source: Source, kinds: int = 4
) -> DataFrame:
    """Cluster races with k-means on their mean speeds at the three measuring points.

    Clusters are numbered from 0 in order of their minimum `session_key`. Races missing any of the
    speeds are excluded.
    """
    silver = Silver.of(spark, source)
    races = staged(
        silver.table(LAPS, *SPEED_COLUMNS)
        .groupBy("session_key")
        .agg(*(avg(positive(col(speed))) for speed in SPEED_COLUMNS))
        .toDF("session_key", *_FEATURE_COLUMNS)
        .dropna()
        .join(silver.races(), "session_key")
    )
    race_count = races.count()
    if not race_count:
        return races.withColumn("cluster", lit(0))
    initial_centroids = _init_centroids_by_speed(races, race_count, kinds)
    clustered = kmeans(
        races, _FEATURE_COLUMNS, initial_centroids, kinds, misplaced_share=0.01
    )
    min_session_keys = dict(
        clustered.groupBy("cluster").agg(F.min("session_key")).collect()
    )
    sorted_clusters = sorted(min_session_keys, key=min_session_keys.get)
    cluster_id = array_position(lit(sorted_clusters), col("cluster")) - 1
    return clustered.withColumn("cluster", cluster_id.cast("int"))


def _init_centroids_by_speed(
    races: DataFrame, race_count: int, num_buckets: int
) -> Centroids:
    """Return the centroids of near-equal buckets of races by top speed, larger buckets first."""
    bucket_size, remainder = divmod(race_count, num_buckets)
    bucket_ends = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets + 1)
    ]
    bucket = sum((col("place") > end).cast("int") for end in bucket_ends)
    order_by = ["avg_st_speed", "session_key"]
    ranked = with_running_aggregates(
        races, [], order_by, {"place": row_number()}, bound=race_count
    )
    return [
        centroid
        for _, centroid in sorted(
            ranked.groupBy(bucket).agg(compute_centroid(_FEATURE_COLUMNS)).collect()
        )
    ]
