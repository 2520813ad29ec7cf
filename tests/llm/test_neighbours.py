from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridlake.llm.neighbours import (
    IndexConfig,
    KdTree,
    ProjectedShard,
    chi_square_quantile,
    find_nearest_neighbours,
    count_required_partitions,
)
from gridlake.llm.queries import find_embedding_neighbours
from gridlake.storage.literals import create_local_dataframe
from tests.compare import values


def table(spark, rows):
    df = create_local_dataframe(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    )
    return df.selectExpr("*", "'mine' AS shard", "'mine' AS score", "'mine' AS width")


def recall(neighbours, vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -inf
    ground_truth = {
        (query, vec_id)
        for query, top_k in zip(query_ids, np.argsort(-scores)[:, :k])
        for vec_id in top_k
    }
    assert [row[:2] for row in neighbours] == [
        (query, n + 1) for query in query_ids for n in range(k)
    ]
    exact_scores = [
        vectors[query] @ vectors[vec_id] for query, _, vec_id, _ in neighbours
    ]
    assert [row[3] for row in neighbours] == pytest.approx(exact_scores, rel=1e-12)
    return len(
        ground_truth & {(query, vec_id) for query, _, vec_id, _ in neighbours}
    ) / len(ground_truth)


def test_chi_square_quantile_matches_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(1).integers(0, 6, (700, 4)).astype(float)
    query = np.array([1.0, 2.5, 0.0, 9.0])
    visited = []
    for indices, radius in KdTree(points, leaf_size=8).nearest_first(query):
        visited.extend(indices)
        assert (
            sorted(visited)
            == np.flatnonzero(((points - query) ** 2).sum(1) <= radius).tolist()
        )
    assert len(visited) == len(points)


def test_search_terminates_early_on_clustered_vectors(monkeypatch):
    rng, candidates = np.random.default_rng(2), []
    vectors = np.repeat(rng.normal(size=(100, 48)), 50, axis=0) + rng.normal(
        0, 0.1, (5_000, 48)
    )
    original_nearest_first = KdTree.nearest_first

    def spy_nearest_first(*args):
        for indices, radius in original_nearest_first(*args):
            candidates.extend(indices)
            yield indices, radius

    monkeypatch.setattr(KdTree, "nearest_first", spy_nearest_first)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = ProjectedShard(np.arange(5_000), vectors, IndexConfig())
    ids, _ = shard.search(0, vectors[0], 10, chi_square_quantile(0.95, 12))
    assert set(ids) < set(range(1, 50)) and len(candidates) < 100


def test_recall_over_shards_and_blocks_with_unequal_norms(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1_500, 16)) * rng.uniform(0.1, 5, (1_500, 1))
    df = table(spark, enumerate(vectors.tolist()))
    config = IndexConfig(shard_rows=400, block_rows=10)
    neighbours = values(
        find_nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 10, config)
    )
    assert recall(neighbours, vectors, np.arange(0, 1_500, 50), 10) >= 0.9


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 5.0]),
        (2, [-1.0, 0.0]),
    ]
    invalid_vectors = None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]
    edge_case_rows = [
        (2, [9.0, 9.0]),
        (None, [9.0, 9.0]),
        (5, [9.0, 9.0, 9.0]),
        *enumerate(invalid_vectors, 6),
    ]
    df = table(spark, valid_rows + edge_case_rows)
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id NOT IN (2, 3, 4) OR vec_id IS NULL")
    )
    assert values(neighbours) == [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    df = table(spark, ((vec_id, [0.1, 0.7, -0.3]) for vec_id in range(900)))
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id = 1"), 3, IndexConfig(shard_rows=300)
    )
    assert values(neighbours, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_input_returns_no_rows(spark):
    assert find_nearest_neighbours(
        table(spark, []), table(spark, [(1, [1.0])])
    ).isEmpty()


def test_recall_on_sample_embeddings(spark, large_tables):
    embeddings = pq.read_table(f"{large_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    neighbours = values(find_embedding_neighbours(spark, large_tables))
    assert recall(neighbours, vectors, np.arange(0, len(vectors), 20), 20) >= 0.95


def test_high_dimensional_vectors_are_partitioned_into_more_shards(spark):
    vectors = np.random.default_rng(15).standard_normal((60, 50))
    df = table(spark, enumerate(vectors.tolist()))
    assert [
        count_required_partitions(df, 30, limit) for limit in (3_000, 1_000, 999)
    ] == [2, 3, 4]
    config = IndexConfig(task_components=999)
    neighbours = values(
        find_nearest_neighbours(df, df.filter("vec_id < 20"), 5, config)
    )
    assert recall(neighbours, vectors, list(range(20)), 5) >= 0.9
