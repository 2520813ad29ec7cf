"""Jaccard similarity self-join on word n-grams, using MinHash locality-sensitive hashing (LSH).

Texts that match on a whole band of MinHash values share a bucket and are candidates (Broder, 1997;
Leskovec, Rajaraman and Ullman, "Mining of massive datasets", chapter 3). Every candidate pair is
verified on its full n-gram sets, without materializing pairs as rows:

- Exact duplicates are collapsed first, keeping only their count.
- A bucket is identified by its first text, the leader. Buckets with the same leader form a cell, so
  a text is shuffled once per leader rather than once per band or candidate pair.
- A large cell is split into blocks, and each pair of blocks is verified as a tile of bounded size.
  A tile returns one row per linked text: its link count and a text in the same component.
- When only clusters are needed, very large cells first compare adjacent blocks. Texts in the
  largest resulting component then only need to be compared with the few texts outside it.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from gridlake.llm import arrays
from gridlake.llm.batches import map_column_chunks
from gridlake.llm.corpus import DistinctTexts, text_digest, working_space
from gridlake.llm.words import Words
from gridlake.operators.components import find_connected_components
from gridlake.operators.hot_groups import get_max_group_size
from gridlake.operators.joins import KeyFilter, enriched, join_raw, null_safe_join
from gridlake.operators.partitioning import get_shuffle_partitions
from gridlake.storage.scratch import staged

# Compute signatures in small chunks so the n-grams stay in the CPU cache across all hash functions.
_SIGNATURE_CHUNK_BYTES = 1 << 18
_MATRIX_CELLS = 1 << 22

# Up to this many blocks, verifying every tile of a cell is faster than running a pruning pass.
_SMALL_CELL_MAX_BLOCKS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH tuning parameters.

    Attributes:
        words: number of words per n-gram. Words are split on ASCII whitespace and not normalized.
            A shorter text, even an empty one, has a single n-gram of all its words.
        threshold: minimum Jaccard similarity for two texts to be linked.
        recall: minimum probability of finding a pair exactly at the threshold. More similar pairs
            are missed far less often.
        hashes: maximum number of MinHash values to compute per text.
        block_texts, block_bytes: target size of each side of a tile.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    hashes: int = 128
    block_texts: int = 500
    block_bytes: int = 2 << 20

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that still meet the target recall."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows_per_band in range(self.hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows_per_band
            if miss_prob ** (self.hashes // rows_per_band) <= 1 - self.recall:
                return (
                    ceil(log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), rows_per_band
        raise ValueError(f"{self.hashes} hashes cannot reach a recall of {self.recall}")


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links` and `class_size` for each row of `docs`.

    `n_links` is the number of other similar rows, including exact duplicates and repeated rows.
    Clusters are the connected components of the similarity graph. `class_id` is the smallest id in
    the cluster, and is null only if all its ids are null. Null texts are treated as empty, and all
    texts without words match each other. Whole texts are compared, other columns are ignored, and
    empty input returns no rows.
    """
    clusters = _cluster_texts(docs, config, count_links=True)
    doc_digests = docs.select("doc_id", text_digest("text").alias("digest"))
    return join_raw(doc_digests, clusters, ["digest"], "left", clusters.count()).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `jaccard_join` cluster, with its columns unchanged.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by the smaller SHA-256
    of the text, then arbitrarily.
    """
    near_duplicates = _cluster_texts(docs, config, count_links=False).filter(
        "NOT is_first"
    )
    sort_key = struct(isnull("doc_id"), "doc_id").alias("order")
    keyed_docs = docs.select(
        struct("*").alias("row"), text_digest("text").alias("digest"), sort_key
    )
    distinct_docs = keyed_docs.groupBy("digest").agg(
        min_by("row", "order").alias("row")
    )
    return distinct_docs.join(near_duplicates, "digest", "left_anti").select("row.*")


def _cluster_texts(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each linked text's cluster by `digest`. `n_links` is only valid with `count_links`."""
    with working_space(docs.sparkSession) as persist_result:
        distinct = DistinctTexts(docs)
        texts = staged(distinct.texts().drop("doc_id"))
        candidates = staged(_find_bucket_leaders(texts, config))
        copy_counts = distinct.index.select("origin", "copies")
        # Most texts share no bucket, so filter them out before the shuffle.
        candidate_texts = KeyFilter(
            candidates.select("origin"), candidates.count()
        ).keep(texts)
        members = candidate_texts.join(candidates, "origin").join(copy_counts, "origin")
        members = staged(members.withColumn("bytes", octet_length("text")))
        edges = _find_links(members, config, count_links)

        components = find_connected_components(edges.select("origin", "reaches"))
        link_counts = edges.groupBy("origin").agg(F.sum("links").alias("links"))
        joined = distinct.index.join(link_counts, "origin", "left").filter(
            "copies > 1 OR links > 0"
        )
        joined = joined.join(components.toDF("origin", "component"), "origin", "left")
        linked = staged(joined.withColumn("component", coalesce("component", "origin")))
        clusters = linked.groupBy("component").agg(
            F.min("doc_id").alias("class_id"),
            F.min("origin").alias("first"),
            F.sum("copies").alias("class_size"),
        )
        return persist_result(
            enriched(linked, clusters, "component").selectExpr(
                "digest",
                "class_id",
                "class_size",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "origin = first AS is_first",
            )
        )


def _find_bucket_leaders(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the per-band `leaders` of each text that shares a bucket; -1 for singleton buckets."""
    num_bands, rows_per_band = config.banding()
    multipliers = (
        arrays.hash_integers(np.arange(num_bands * rows_per_band))
        .astype(np.uint32)
        .reshape(num_bands, rows_per_band)
        | 1
    )

    def compute_band_hashes(chunk: pa.Array) -> pa.Array:
        ngram_hashes, offsets = _hash_ngrams(chunk, config.words)
        ngram_hashes = (arrays.hash_integers(ngram_hashes) >> 32).astype(np.uint32)
        keys = np.tile(arrays.hash_integers(np.arange(num_bands))[:, None], len(chunk))
        for row in multipliers.T:
            min_hashes = [
                np.minimum.reduceat(ngram_hashes * multiplier, offsets[:-1])
                for multiplier in row
            ]
            keys = arrays.hash_integers(keys ^ np.stack(min_hashes))
        return arrays.list_array(
            keys.T.ravel().view(np.int64), np.arange(len(chunk) + 1) * num_bands
        )

    keys = map_column_chunks(
        compute_band_hashes, col("text"), "array<bigint>", _SIGNATURE_CHUNK_BYTES
    ).alias("keys")
    signatures = texts.select("origin", keys)
    entries = staged(
        signatures.select("origin", posexplode("keys").alias("band", "bucket"))
    )
    leader = F.min("origin").alias("leader")
    buckets = entries.groupBy("bucket").agg(leader, count("*").alias("n"))
    collisions = null_safe_join(
        entries, buckets.filter("n > 1").drop("n"), "inner", ["bucket"]
    )
    leader_by_band = map_from_entries(collect_list(struct("band", "leader"))).alias(
        "by_band"
    )
    leaders = transform(
        sequence(lit(0), lit(num_bands - 1)),
        lambda band: coalesce(try_element_at("by_band", band), lit(-1)),
    )
    return (
        collisions.groupBy("origin")
        .agg(leader_by_band)
        .select("origin", leaders.alias("leaders"))
    )


def _find_links(
    members: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Find all links if `count_links` is set, otherwise enough to determine the clusters."""
    cell = explode(array_distinct(array_remove("leaders", -1))).alias("cell")
    cell_members = members.select("*", cell, lit(False).alias("settled"))
    all_blocks = sequence(lit(0), col("partners") - 1)
    if (
        count_links
        or get_max_group_size(cell_members, ["cell"])
        <= _SMALL_CELL_MAX_BLOCKS * config.block_texts
    ):
        return staged(_verify_candidates(cell_members, config, all_blocks))

    adjacent_blocks = array(
        *(pmod(col("block") + step, col("partners")) for step in (-1, 1))
    )
    ring_edges = staged(
        _verify_candidates(cell_members, config, array_distinct(adjacent_blocks))
    )
    components = staged(
        find_connected_components(ring_edges.select("origin", "reaches")).toDF(
            "origin", "part"
        )
    )
    cell_members = cell_members.join(components, "origin", "left")
    component_sizes = cell_members.dropna(subset="part").groupBy("cell", "part").count()
    largest_components = component_sizes.groupBy("cell").agg(
        F.max(struct("count", "part"))["part"].alias("largest")
    )
    in_largest_component = coalesce(col("part") == col("largest"), lit(False))
    cell_members = enriched(
        cell_members, staged(largest_components), "cell"
    ).withColumn("settled", in_largest_component)
    return ring_edges.union(
        staged(_verify_candidates(cell_members, config, all_blocks))
    )


def _verify_candidates(
    cell_members: DataFrame, config: SimilarityConfig, other_blocks: Column
) -> DataFrame:
    """Return a link count (`links`) and a connected text (`reaches`) per tile and linked text.

    Each text is compared with the `other_blocks` of its cell, chosen from the first `partners`
    blocks. Texts marked `settled` are already connected, so they are assigned to the last blocks
    and are not compared with each other.
    """

    def count_blocks(condition: Column) -> Column:
        num_texts = count_if(condition)
        num_bytes = F.sum(condition.cast("int") * col("bytes"))
        required_blocks = greatest(
            num_texts / config.block_texts, num_bytes / config.block_bytes
        )
        return least(F.ceil(required_blocks), num_texts)

    is_settled = col("settled")
    unsettled_blocks = col("first")
    settled_blocks = col("last")
    block_counts = count_blocks(~is_settled).alias("first"), count_blocks(
        is_settled
    ).alias("last")
    cells = cell_members.groupBy("cell").agg(*block_counts)
    cell_members = enriched(
        cell_members, cells.filter("first != 1 OR last != 0"), "cell"
    )
    origin_hash = xxhash64("origin")
    block = when(
        is_settled, unsettled_blocks + pmod(origin_hash, settled_blocks)
    ).otherwise(pmod(origin_hash, unsettled_blocks))
    block_pair = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = (
        cell_members.fillna({"first": 1, "last": 0})
        .withColumn("block", block)
        .withColumn(
            "partners",
            when(is_settled, unsettled_blocks).otherwise(
                unsettled_blocks + settled_blocks
            ),
        )
        .filter("partners > 0")
        .withColumn("other", explode(other_blocks))
        .withColumns(block_pair)
        .select("cell", *block_pair, "block", "origin", "copies", "leaders", "text")
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, config)

    # Tile cost scales with pair count rather than bytes, so AQE must not coalesce these partitions.
    grouped_tiles = tiles.repartition(
        get_shuffle_partitions(tiles), "cell", *block_pair
    ).groupBy("cell", *block_pair)
    return grouped_tiles.applyInArrow(
        verify, "origin bigint, reaches bigint, links bigint"
    )


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    origins, copy_counts, block_ids = (
        tile[name].to_numpy() for name in ("origin", "copies", "block")
    )
    cell, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "low", "high")
    )
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )

    # A pair can appear in several cells. Count it only in the cell of its first matching band.
    band_matches = (leaders[:, None] == leaders[None]) & (leaders >= 0)
    first_leader = np.take_along_axis(leaders, band_matches.argmax(axis=2), axis=1)
    adjacency = band_matches.any(axis=2) & (first_leader == cell)
    adjacency &= (
        origins[:, None] != origins
        if low_block == high_block
        else block_ids[:, None] != block_ids
    )

    candidate_rows = np.flatnonzero(adjacency.any(axis=1))
    if len(candidate_rows):
        similarities = _compute_jaccard_matrix(
            tile["text"].take(candidate_rows).combine_chunks(), config.words
        )
        adjacency[np.ix_(candidate_rows, candidate_rows)] &= (
            similarities >= config.threshold
        )
    labels = np.arange(len(tile))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels[min_labels]
    edges = {
        "origin": origins,
        "reaches": origins[labels],
        "links": adjacency @ copy_counts,
    }
    return pa.table(edges).filter(adjacency.any(axis=1))


def _compute_jaccard_matrix(texts: pa.Array, ngram_size: int) -> np.ndarray:
    """Compute pairwise Jaccard similarities from the text-by-n-gram incidence matrix."""
    ngram_hashes, offsets = _hash_ngrams(texts, ngram_size)
    codes = (
        pa.array(ngram_hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    occurrences = np.sort(
        codes * len(texts) + arrays.offsets_to_parent_indices(offsets)
    )
    ngram_ids, text_ids = np.divmod(
        occurrences[arrays.mark_run_starts(occurrences)], len(texts)
    )
    set_sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    column_ids = np.cumsum(arrays.mark_run_starts(ngram_ids[is_shared])) - 1
    text_ids = text_ids[is_shared]

    intersections = np.zeros((len(texts), len(texts)))
    num_columns = column_ids.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(texts))
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(texts), min(chunk_size, num_columns - start)), dtype=np.float32
        )
        incidence[text_ids[chunk], column_ids[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _hash_ngrams(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all n-grams and each text's offset into them."""
    words = Words(texts)
    counts = np.diff(words.offsets)
    padded_offsets = arrays.lengths_to_offsets(np.maximum(counts, ngram_size))
    word_hashes = np.zeros(padded_offsets[-1], dtype=np.uint64)
    word_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    counts = np.diff(padded_offsets) - ngram_size + 1
    ngram_hashes = arrays.gram_hashes(word_hashes, ngram_size)[
        arrays.concat_ranges(padded_offsets[:-1], counts)
    ]
    return ngram_hashes, arrays.lengths_to_offsets(counts)
