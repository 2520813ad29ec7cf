"""Exact substring deduplication using a suffix array.

Suffixes that share their first `length` bytes are adjacent in the suffix array, and all but the
earliest are duplicates (Lee et al., "Deduplicating training data makes language models better",
2022). The array is built by prefix doubling with discarding (Manber and Myers, 1993; Dementiev et
al., 2008), up to a prefix of `length` bytes.

Prefix doubling shuffles many times its input size, so two exact prefilters run first: suffixes with
a unique anchor are dropped, and identical fragments are deduplicated. The remaining fragments are
grouped into blocks of similar content, and each block deduplicates its prefixes before every sort.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    substring,
    when,
    xxhash64,
)

from gridlake.llm import arrays
from gridlake.llm.anchors import ByteUnits, AnchorRuns, find_shared_segments
from gridlake.llm.batches import empty_if_null, map_row_chunks
from gridlake.llm.corpus import DistinctTexts, working_space
from gridlake.llm.spans import let, merge_spans, map_gaps, get_spans_to_remove
from gridlake.operators.union import union_all
from gridlake.storage.scratch import staged

# Anchors with more distinct fragments than this in one chunk are spread across tasks to avoid skew.
_HOT_ANCHOR_THRESHOLD = 16
_UNRANKED = -1

_FRAGMENTS_SCHEMA = (
    "origin bigint, place bigint, count int, anchor bigint, first_hit bigint, last_hit bigint,"
    " crowded boolean, text binary"
)
_BLOCKS_SCHEMA = (
    "block bigint, start int, origin bigint, place bigint, count int, text binary"
)
_OCCURRENCES_SCHEMA = "block bigint, earliest bigint, latest bigint, positions binary"
_SEEDS_SCHEMA = f"seed binary, {_OCCURRENCES_SCHEMA}"
_PAIRS_SCHEMA = f"head bigint, tail bigint, {_OCCURRENCES_SCHEMA}"
_SUFFIXES_SCHEMA = "origin bigint, place bigint, rank bigint, earliest bigint"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, seed_length: int = 32
) -> DataFrame:
    """Remove from each `text` every substring of `length` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a smaller offset in the same one.
    Matches may overlap, never span documents, and are computed on the original input. The first
    sort compares at most `seed_length` bytes, which affects performance but not the result.

    Returns every row with two added columns, overwriting any of the same name: the `removed` spans
    and the `kept` bytes. `kept` is binary because a span may split a multibyte character. Null text
    is treated as empty. Rows with the same id and text count as one document and get the same
    result. Null ids sort last, and different texts with the same id are ordered by SHA-256 digest.
    """
    if length < 1 or seed_length < 1:
        raise ValueError("lengths must be positive")
    distinct_texts = DistinctTexts(docs)
    with working_space(docs.sparkSession) as materialize:
        fragments = find_shared_segments(distinct_texts, ByteUnits, length)
        duplicate_dfs = []
        # Deduplicate long fragments first (cheap to compare), then short ones (less left to sort).
        for gram in (length - length // 2, length - length // 12):
            duplicates_df, fragments = _split_duplicate_fragments(
                fragments, length, gram
            )
            duplicate_dfs.append(duplicates_df)
        suffixes_df = rank_repeated_suffixes(fragments, length, seed_length)
        repeated_df = suffixes_df.filter("place > earliest").withColumn("count", lit(1))
        start = col("place") - col("origin")
        span_cols = start.alias("start"), (start + col("count") + length - 1).alias(
            "end"
        )
        spans_df = materialize(
            merge_spans(
                union_all([*duplicate_dfs, repeated_df]).select("origin", *span_cols)
            )
        )

    text_bytes = empty_if_null("row.text").cast("binary")
    joined_df = distinct_texts.beside(docs, spans_df).withColumn(
        "removed", get_spans_to_remove(F.length(text_bytes), length)
    )
    kept_bytes = let(text_bytes, lambda data: _remove_byte_spans(data, col("removed")))
    row = col("row").withField("removed", col("removed")).withField("kept", kept_bytes)
    return joined_df.select(row.alias("row")).select("row.*")


def rank_repeated_suffixes(
    fragments: DataFrame, length: int, seed_length: int
) -> DataFrame:
    """Rank the suffixes of `fragments` that share their first `length` bytes with another suffix.

    `fragments` must be materialized, with an `origin`, a unique `place` and a short binary `text`.
    Each output row has the suffix's `origin` and `place`, the lexicographic `rank` of its prefix,
    and the `earliest` place with that rank. Each pass sorts prefixes by the ranks of their halves.
    """
    widths = [length]
    while widths[0] > seed_length:
        widths.insert(0, (widths[0] + 1) // 2)
    steps = [next_width - width for width, next_width in zip(widths, widths[1:])]

    blocks_df = staged(_assign_blocks(fragments, length))
    block_layouts = blocks_df.drop("text").groupBy("block")

    def build_rank_pairs(ties: DataFrame, remaining_steps: list[int]) -> DataFrame:
        cogrouped = block_layouts.cogroup(ties.drop("earliest").groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_ties: _pairs(block, block_ties, remaining_steps),
            _PAIRS_SCHEMA,
        )

    seeds_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: _build_seed_prefixes(block, widths[0], steps), _SEEDS_SCHEMA
    )
    ties = _rank_duplicate_prefixes(staged(seeds_df), "seed")
    for step_idx in range(len(steps)):
        ties = _rank_duplicate_prefixes(
            staged(build_rank_pairs(ties, steps[step_idx:])), "head", "tail"
        )
    return block_layouts.cogroup(ties.groupBy("block")).applyInArrow(
        _get_tied_suffixes, _SUFFIXES_SCHEMA
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    parts = map_gaps(
        spans, F.length(data), lambda start, count: substring(data, start, count)
    )
    return array_join(parts.cast("array<string>"), "").cast("binary")


def _assign_blocks(fragments: DataFrame, length: int) -> DataFrame:
    """Assign each fragment a `block` (one per chunk), a `start` offset and a suffix `count`."""

    def build_block(chunk: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        offsets = ByteUnits(chunk["text"]).offsets.astype(np.int32)
        return {
            "block": pa.repeat(chunk["place"][0], len(chunk)),
            "start": offsets[:-1],
            "origin": chunk["origin"],
            "place": chunk["place"],
            "count": np.diff(offsets) - length + 1,
            "text": chunk["text"],
        }

    return map_row_chunks(
        build_block, fragments.filter(F.length("text") >= length), _BLOCKS_SCHEMA
    )


def _rank_duplicate_prefixes(prefixes_df: DataFrame, *key: str) -> DataFrame:
    """Sort prefixes globally by `key` and assign a `rank` to those that occur more than once.

    Each prefix has at most one row per block, so frequent prefixes do not cause skew.
    """
    sorted_df = prefixes_df.repartitionByRange(*key).sortWithinPartitions(*key)
    key_window = Window.partitionBy(*key)
    ranked_df = sorted_df.withColumn("row", monotonically_increasing_id()).select(
        "block",
        "positions",
        F.min("row").over(key_window).alias("rank"),
        F.min("earliest").over(key_window).alias("earliest"),
        F.max("latest").over(key_window).alias("latest"),
    )
    return ranked_df.filter("latest > earliest").drop("latest")


class _Block:
    """The fragments of one block. Positions are byte offsets from the start of the block."""

    def __init__(self, fragments: pa.Table):
        self.fragments = fragments.sort_by("start")
        self._start, self._place, self._count = (
            self.fragments[name].to_numpy() for name in ("start", "place", "count")
        )

    def needed(self, steps: list[int]) -> np.ndarray:
        """Return the positions whose ranks are required by the remaining `steps`."""
        is_needed = np.zeros(self.reach(steps), dtype=bool)
        is_needed[arrays.concat_ranges(self._start, self._count)] = True
        for step in steps:
            is_needed[step:] = is_needed[step:] | is_needed[:-step]
        return np.flatnonzero(is_needed)

    def reach(self, steps: list[int]) -> int:
        """Return the exclusive upper bound of the `needed` positions."""
        return self._start[-1] + self._count[-1] + sum(steps)

    def located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fragment index and global offset (`place`) of each position."""
        fragment_idx = np.searchsorted(self._start, positions, side="right") - 1
        return fragment_idx, positions + (self._place - self._start)[fragment_idx]

    def merged(
        self, positions: np.ndarray, prefixes: pa.Array
    ) -> tuple[np.ndarray, dict]:
        """Deduplicate `prefixes`, returning one index per prefix and the occurrence columns."""
        codes = prefixes.dictionary_encode().indices.to_numpy()
        order = np.argsort(codes)
        offsets = arrays.lengths_to_offsets(np.bincount(codes))
        global_offsets = self.located(positions)[1][order]
        return order[offsets[:-1]], {
            "block": pa.repeat(self.fragments["block"][0], len(offsets) - 1),
            "earliest": np.minimum.reduceat(global_offsets, offsets[:-1]),
            "latest": np.maximum.reduceat(global_offsets, offsets[:-1]),
            "positions": arrays.binary_array(
                positions[order].astype(np.int32), offsets
            ),
        }


def _build_seed_prefixes(fragments: pa.Table, width: int, steps: list[int]) -> pa.Table:
    """Return a block's distinct prefixes of `width` bytes, used to seed prefix doubling."""
    block = _Block(fragments)
    data, _ = arrays.get_bytes_and_offsets(block.fragments["text"].combine_chunks())
    positions = block.needed(steps)
    seeds = _pack_matrix_rows(
        np.lib.stride_tricks.sliding_window_view(data, width)[positions]
    )
    distinct_idx, occurrences = block.merged(positions, seeds)
    return pa.table({"seed": seeds.take(distinct_idx), **occurrences})


def _pairs(fragments: pa.Table, ties: pa.Table, steps: list[int]) -> pa.Table:
    """Return a block's distinct rank pairs for positions `steps[0]` bytes apart."""
    block = _Block(fragments)
    row_idx, tied_positions = _explode_positions(ties)
    ranks = np.full(block.reach(steps), _UNRANKED)
    ranks[tied_positions] = ties["rank"].to_numpy()[row_idx]
    positions = block.needed(steps[1:])
    head = ranks[positions]
    tail = ranks[positions + steps[0]]
    # An unranked half is unique, so any prefix containing it is also unique.
    is_tied = (head != _UNRANKED) & (tail != _UNRANKED)
    head, tail = head[is_tied], tail[is_tied]
    distinct_idx, occurrences = block.merged(
        positions[is_tied], _pack_matrix_rows(np.c_[head, tail])
    )
    return pa.table(
        {"head": head[distinct_idx], "tail": tail[distinct_idx], **occurrences}
    )


def _get_tied_suffixes(fragments: pa.Table, ties: pa.Table) -> pa.Table:
    """Return one row for each suffix in a block that is still tied after the final sort."""
    block = _Block(fragments)
    row_idx, tied_positions = _explode_positions(ties)
    fragment_idx, global_offsets = block.located(tied_positions)
    rank_cols = {name: ties[name].take(row_idx) for name in ("rank", "earliest")}
    return pa.table(
        {
            "origin": block.fragments["origin"].take(fragment_idx),
            "place": global_offsets,
            **rank_cols,
        }
    )


def _explode_positions(ties: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Explode the packed `positions` column into parent row indices and positions."""
    data, offsets = arrays.get_bytes_and_offsets(ties["positions"].combine_chunks())
    positions = data.view(np.int32)
    return arrays.offsets_to_parent_indices(offsets // positions.itemsize), positions


def _pack_matrix_rows(matrix: np.ndarray) -> pa.Array:
    return arrays.binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _split_duplicate_fragments(
    segments_df: DataFrame, length: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Split materialized segments into fragments using anchors of `gram` bytes.

    Returns the duplicates of earlier fragments, as `count` windows starting at `place`, and the
    remaining fragments that may still contain a duplicate window. Fragments are co-located by anchor.
    """
    build_fragments = partial(_build_fragments, length, gram)
    fragments = map_row_chunks(
        build_fragments,
        segments_df.select("origin", "place", "text"),
        _FRAGMENTS_SCHEMA,
    )
    fallback_key = when(isnull("text"), xxhash64("place")).otherwise(xxhash64("text"))
    fragments = fragments.withColumn("anchor", coalesce("anchor", fallback_key))

    anchor_window = Window.partitionBy("anchor")
    previous_text = lag("text").over(anchor_window.orderBy("text", "place"))
    flagged_df = fragments.withColumn(
        "is_copy", isnull("text") | previous_text.eqNullSafe(col("text"))
    )
    first_hit = F.min(when(~col("is_copy"), col("first_hit"))).over(anchor_window)
    last_hit = F.max(when(~col("is_copy"), col("last_hit"))).over(anchor_window)
    classified_df = flagged_df.withColumn(
        "in_doubt", (first_hit < last_hit) | F.max("crowded").over(anchor_window)
    )
    candidate_text = when(~col("is_copy"), col("text")).alias("text")
    result_df = staged(
        classified_df.filter("is_copy OR in_doubt").select(
            "origin", "place", "count", candidate_text
        )
    )
    return result_df.filter("text IS NULL").drop("text"), result_df.filter(
        "text IS NOT NULL"
    ).drop("count")


def _build_fragments(
    length: int, gram: int, chunk: pa.RecordBatch
) -> dict[str, np.ndarray | pa.Array]:
    """Split a chunk of segments into fragments, limiting how many share an `anchor` or `text`.

    Both columns are null for duplicates within the chunk. A hot (`crowded`) anchor is kept on only
    one of its fragments, which marks it as repeated for fragments from other chunks.
    """
    units = ByteUnits(chunk["text"])
    runs = AnchorRuns(units, length, gram, bounded=True)
    segment_offsets = chunk["place"].to_numpy()[runs.text]
    global_offsets = segment_offsets + runs.start
    texts = units.excerpts(
        runs.text, runs.start, runs.count + length - 1
    ).dictionary_encode()
    codes = texts.indices.to_numpy()
    earliest = np.full(len(texts.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(earliest, codes, global_offsets)
    is_duplicate = global_offsets > earliest[codes]

    distinct_idx = np.flatnonzero(~is_duplicate)
    anchors = np.unique_all(runs.anchor[distinct_idx])
    is_hot = np.zeros_like(is_duplicate)
    is_hot[distinct_idx] = (
        anchors.counts[anchors.inverse_indices] > _HOT_ANCHOR_THRESHOLD
    )
    anchor_null_mask = is_duplicate | is_hot
    anchor_null_mask[distinct_idx[anchors.indices]] = False
    return {
        "origin": chunk["origin"].to_numpy()[runs.text],
        "place": global_offsets,
        "count": runs.count.astype(np.int32),
        "anchor": pa.array(runs.anchor, mask=anchor_null_mask),
        "first_hit": segment_offsets + runs.first_hit,
        "last_hit": segment_offsets + runs.last_hit,
        "crowded": is_hot,
        "text": texts.dictionary.take(pa.array(codes, mask=is_duplicate)),
    }
