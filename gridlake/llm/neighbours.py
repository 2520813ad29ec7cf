"""Approximate maximum inner product search (MIPS) with a compact index.

A Gaussian random projection to m dimensions scales a squared distance by a chi-square variable with
m degrees of freedom. A kd-tree yields the projected points nearest first, and each candidate is
verified on the original vectors. The search stops once any vector better than the k-th best would
already have been visited, with the required confidence (Sun et al., "SRS", VLDB 2014).

Vectors are hash-partitioned into shards and queries into blocks, so a task holds one of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gridlake.llm.arrays import lengths_to_offsets, concat_ranges
from gridlake.operators.partitioning import get_parallelism, get_shuffle_partitions
from gridlake.storage.scratch import staged

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexConfig:
    """Parameters that control the trade-off between search cost and recall.

    Attributes:
        dimensions: number of projected dimensions. Higher values tighten the stopping criterion
            but make kd-tree pruning less effective.
        confidence: minimum probability, over random projections, of finding each true neighbour.
        shard_rows, block_rows: target number of vectors and queries per task, respectively.
        seed: random seed for the projection.
        task_components: target maximum number of vector components per shard or block.
            High-dimensional vectors are split across more partitions, so task memory does not
            grow with the embedding dimension.
    """

    dimensions: int = 12
    confidence: float = 0.95
    shard_rows: int = 50_000
    block_rows: int = 10_000
    seed: int = 0
    task_components: int = 8_000_000


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    index: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return the approximate top `k` vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns; other columns are ignored. The score is the
    double-precision inner product, and ties are broken by the smaller id. A query's candidates are
    the vectors of the same dimension, excluding its own id. If there are fewer than `k`, all are
    returned.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null
    or non-finite value. Duplicate ids keep the lexicographically smallest vector. Empty input
    returns no rows.
    """
    if k < 1 or not 0 < index.confidence < 1:
        raise ValueError("k must be positive and the confidence must lie in (0, 1)")
    vectors = staged(_clean_embeddings(vectors))
    queries = staged(_clean_embeddings(queries))
    num_shards = count_required_partitions(
        vectors, index.shard_rows, index.task_components
    )
    # The vectors are replicated for every block, so add only enough blocks to keep all cores busy.
    num_blocks = count_required_partitions(
        queries, index.block_rows, index.task_components
    )
    num_blocks = max(num_blocks, ceil(get_parallelism(queries) / num_shards))
    max_distortion = chi_square_quantile(index.confidence, index.dimensions)

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        replicated = df.select(
            "*",
            size("embedding").alias("width"),
            pmod(xxhash64("vec_id"), lit(num_partitions))
            .cast("int")
            .alias(partition_col),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        )
        # Tile cost scales with pair count, so AQE must not coalesce these partitions by byte size.
        tile_keys = "width", "shard", "block"
        return replicated.repartition(get_shuffle_partitions(df), *tile_keys).groupBy(
            *tile_keys
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _MATCHES_SCHEMA.empty_table()
        projected_shard = ProjectedShard(*_extract_ids_and_vectors(shard), index)
        query_ids, query_vectors = _extract_ids_and_vectors(block)
        results = (
            projected_shard.search(*query, k, max_distortion)
            for query in zip(query_ids, query_vectors)
        )
        neighbour_ids, scores = zip(*results)
        repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
        return pa.table(
            [repeated_query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
            schema=_MATCHES_SCHEMA,
        )

    tiles = group_by_tile(vectors, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    matches = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def count_required_partitions(
    vectors: DataFrame, max_rows: int, max_components: int
) -> int:
    """Return the minimum number of equal-sized partitions that meets both limits, at least 1."""
    num_rows, num_components = vectors.agg(count("*"), F.sum(size("embedding"))).first()
    return max(
        1, ceil(num_rows / max_rows), ceil((num_components or 0) / max_components)
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        orders = (degrees_of_freedom / 2 + term for term in range(100 + 2 * int(value)))
        return sum(exp(n * log(value / 2) - value / 2 - lgamma(n + 1)) for n in orders)

    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    grouped_by_id = df.filter(is_valid).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return grouped_by_id.agg(F.min("embedding").alias("embedding"))


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


class ProjectedShard:
    """A shard of vectors, indexed by their random projections.

    Vectors are augmented with an extra coordinate so that they all lie on a sphere. For a query
    scaled to that sphere, maximum inner product search reduces to nearest neighbour search.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, index: IndexConfig):
        self._ids, self._vectors = ids, vectors
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._radius = norms.max()
        augmented = np.column_stack(
            [vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)]
        )
        shape = augmented.shape[1], index.dimensions
        self._projection = np.random.default_rng(index.seed).standard_normal(shape)
        self._tree = KdTree((augmented @ self._projection).astype(np.float32))
        self._rough = augmented[:, :-1].astype(np.float32)
        self._rough_error = 2 * (vectors.shape[1] + 2) * np.finfo(np.float32).eps

    def search(
        self, query_id: int, query: np.ndarray, k: int, max_distortion: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the approximate top `k` vectors.

        `max_distortion` is the assumed upper bound on the factor by which projection scales a
        squared distance. Candidates are prefiltered in float32, then rescored in float64.
        """
        norm = np.hypot.reduce(query, initial=0)
        unit_query = (query / norm).astype(np.float32)
        projected = (unit_query @ self._projection[:-1]).astype(np.float32)
        top_rows = np.empty(0, dtype=np.int64)
        scores = np.empty(0)
        kth_cosine = -np.inf
        for rows, squared_radius in self._tree.nearest_first(projected):
            cosines = self._rough.take(rows, axis=0) @ unit_query
            rows = rows[cosines >= kth_cosine - self._rough_error]
            rows = rows[self._ids[rows] != query_id]
            exact_scores = np.einsum("ij,j->i", self._vectors[rows], query)
            top_rows = np.concatenate([top_rows, rows])
            scores = np.concatenate([scores, exact_scores])
            order = np.lexsort((self._ids[top_rows], -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]
            if len(top_rows) == k:
                kth_cosine = scores[-1] / norm / self._radius
            if squared_radius > max_distortion * (
                2 - 2 * kth_cosine + self._rough_error
            ):
                break
        return self._ids[top_rows], scores


class KdTree:
    """A kd-tree with median splits on the widest dimension and a bounding box for each leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int = 32):
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= leaf_size:
                leaves.append(rows)
            else:
                split_values = points[rows, np.ptp(points[rows], axis=0).argmax()]
                stack.extend(
                    np.array_split(rows[np.argsort(split_values, kind="stable")], 2)
                )
        self._rows = np.concatenate(leaves)
        self._points = points[self._rows].T.copy()
        self._sizes = np.array([len(leaf) for leaf in leaves])
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._lows = np.minimum.reduceat(self._points, self._starts, axis=1)
        self._highs = np.maximum.reduceat(self._points, self._starts, axis=1)

    def nearest_first(
        self, point: np.ndarray, growth_factor: float = 1.2
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield (row indices, squared radius) batches as the search radius around `point` expands.

        After each batch, all points within the radius have been yielded and no leaf beyond it has
        been scanned.
        """
        point = point[:, None]
        leaf_distances = _squared_norms(point.clip(self._lows, self._highs) - point)
        leaf_order = np.argsort(leaf_distances)
        leaf_distances = leaf_distances[leaf_order]
        pending, distances = self._open(leaf_order[:1], point)
        num_scanned, squared_radius = 1, distances.min()
        while num_scanned < len(leaf_order) or len(pending):
            scan_end = max(
                num_scanned,
                np.searchsorted(leaf_distances, squared_radius, side="right"),
            )
            new_positions, new_distances = self._open(
                leaf_order[num_scanned:scan_end], point
            )
            pending = np.append(pending, new_positions)
            distances = np.append(distances, new_distances)
            num_scanned = scan_end
            in_radius = distances <= squared_radius
            yield self._rows.take(pending.compress(in_radius)), squared_radius
            pending = pending.compress(~in_radius)
            distances = distances.compress(~in_radius)
            next_distances = distances if len(pending) else leaf_distances[num_scanned:]
            squared_radius = max(
                squared_radius * growth_factor, next_distances.min(initial=np.inf)
            )

    def _open(
        self, leaves: np.ndarray, point: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = concat_ranges(self._starts[leaves], self._sizes[leaves])
        return positions, _squared_norms(self._points.take(positions, axis=1) - point)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", differences, differences)
