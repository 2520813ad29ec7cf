"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from gridlake.operators.partitioning import get_max_group_rows, coalesce_by_row_count
from gridlake.storage.scratch import staged

_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def find_connected_components(df: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by one of the component's nodes.

    `df` is an edge list with two bigint columns; nodes with only self-loops are excluded. Each
    iteration assigns random priorities and merges every node into the one with the lowest value
    reachable within a chunk of edges. This always covers its direct neighbours, so the graph shrinks
    by a constant factor in expectation and even a long chain takes only O(log n) iterations.
    """
    edges_df = _deduplicate_edges(df.toDF("one", "other"))
    rng = Random(0)
    mapping_dfs = []
    while edge_count := edges_df.count():
        odd_multiplier = rng.getrandbits(63) | 1
        roots_df = _find_local_roots(
            coalesce_by_row_count(edges_df, edge_count), odd_multiplier
        )
        mapping_df = staged(
            roots_df.groupBy("node").agg(min_by("root", "ticket").alias("component"))
        )
        mapping_dfs.append(mapping_df)
        edges_df = _deduplicate_edges(
            edges_df.join(mapping_df.toDF("low", "one"), "low").join(
                mapping_df.toDF("high", "other"), "high"
            )
        )
    labels_df = mapping_dfs.pop() if mapping_dfs else edges_df.toDF("node", "component")
    for mapping_df in reversed(mapping_dfs):
        joined_df = mapping_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("low"), greatest("one", "other").alias(
        "high"
    )
    return staged(edges_df.filter("one != other").select(*endpoints).distinct())


def _find_local_roots(edges_df: DataFrame, odd_multiplier: int) -> DataFrame:
    """Find each node's `root` per chunk of edges: the reachable node with the lowest `ticket`.

    `ticket` is a priority, computed as the node id times `odd_multiplier` with 64-bit wraparound,
    so it is unique per node.
    """
    batch_rows = int(edges_df.sparkSession.conf.get(_BATCH_ROWS_SETTING))
    batches_per_chunk = (
        max(1, get_max_group_rows(edges_df) // batch_rows) if batch_rows > 0 else 1
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            node_ids = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            hashed_ids = node_ids * odd_multiplier
            priorities, first_idx, endpoints = np.unique(
                hashed_ids, return_index=True, return_inverse=True
            )
            root = np.arange(len(priorities))
            src, dst = endpoints.reshape(2, -1)
            while (src != dst).any():
                np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
                while (root != root[root]).any():
                    root = root[root]
                src, dst = root[src], root[dst]
            nodes = node_ids[first_idx]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "ticket": priorities[root]}
            )

    return edges_df.mapInArrow(
        contract_chunks, "node bigint, root bigint, ticket bigint"
    )
