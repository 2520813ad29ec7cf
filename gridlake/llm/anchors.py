"""Winnowing prefilter that discards the windows of a corpus that cannot be duplicates.

A window's anchor is the minimum hash of the shorter n-grams it contains (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually
share one. Shuffling one row per run of windows with the same anchor is therefore enough to prove
most windows unique, without ever missing a duplicate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from gridlake.llm import arrays
from gridlake.llm.batches import map_row_chunks
from gridlake.llm.corpus import DistinctTexts
from gridlake.llm.spans import merge_spans
from gridlake.llm.words import Words
from gridlake.storage.scratch import passing_stages, staged

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

_RUNS_SCHEMA = "anchor bigint, origin bigint, start int, count int, shared boolean"
_SEGMENTS_SCHEMA = "origin bigint, doc_id bigint, place bigint, text binary"


class AnchorRuns:
    """The sliding windows of a chunk of texts, grouped into runs with the same anchor.

    Args:
        ngram_size: the number of units in an anchor n-gram.
        bounded: whether to split runs whose length only periodic text can produce.

    Attributes:
        text, start, count: each run's text index, starting unit offset and number of windows.
        anchor: the run's anchor hash.
        first_hit, last_hit: the anchor's unit offset in the text for the run's first and last
            window. If these are equal, the run contains no two identical windows.
    """

    def __init__(
        self,
        units: ByteUnits | WordUnits,
        window: int,
        ngram_size: int,
        bounded: bool = False,
    ):
        hashes = units.gram_hashes(ngram_size)
        offsets = units.offsets
        ngrams_per_window = window - ngram_size + 1
        # Pack each hash's position into its low 32 bits so the minimum also gives the argmin.
        packed = hashes & ~_LOW_32_BITS_MASK
        packed |= np.arange(len(hashes), dtype=np.uint64)
        window_minima = arrays.sliding_minimum(packed, ngrams_per_window)

        def locate_anchors(window_starts: np.ndarray) -> np.ndarray:
            return (window_minima[window_starts] & _LOW_32_BITS_MASK).astype(np.int64)

        change_points = np.flatnonzero(arrays.mark_run_starts(window_minima))
        start_limits = np.maximum(offsets[:-1], offsets[1:] - window + 1)
        is_boundary = np.zeros(offsets[-1] + 1, dtype=bool)
        is_boundary[
            change_points[arrays.mark_run_starts(hashes[locate_anchors(change_points)])]
        ] = is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        run_starts = boundaries[:-1]
        run_lengths = np.where(
            boundaries[:-1] < start_limits[text_idx], np.diff(boundaries), 0
        )

        max_length = ngrams_per_window if bounded else len(is_boundary)
        split_counts = -(-run_lengths // max_length)
        run_idx = np.repeat(np.arange(len(split_counts)), split_counts)
        split_offsets = (
            arrays.concat_ranges(np.zeros_like(split_counts), split_counts) * max_length
        )
        self.text = text_idx[run_idx]
        run_starts = run_starts[run_idx] + split_offsets
        self.start = run_starts - offsets[self.text]
        self.count = np.minimum(max_length, run_lengths[run_idx] - split_offsets)
        self.anchor = hashes[locate_anchors(run_starts)].view(np.int64)
        self.first_hit = locate_anchors(run_starts) - offsets[self.text]
        self.last_hit = locate_anchors(run_starts + self.count - 1) - offsets[self.text]


class ByteUnits:
    """A chunk of texts tokenized into bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = arrays.get_bytes_and_offsets(texts)

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of `width` bytes starting at each position."""
        block_width = min(width, 8)
        blocks = arrays.sliding_uint64(self.data) << np.uint64(64 - 8 * block_width)
        return (
            arrays.gram_hashes(blocks, width, block_width)
            if width > 8
            else arrays.hash_integers(blocks)
        )

    def excerpts(
        self, text_idx: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> pa.Array:
        """Extract `length` bytes at byte offset `start` from each text in `text_idx`."""
        return _extract_slices(self.data, self.offsets[text_idx] + start, length)


class WordUnits:
    """A chunk of texts tokenized into whitespace-delimited words."""

    def __init__(self, texts: pa.Array):
        self._words = Words(texts)
        self.offsets = self._words.offsets

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each position."""
        return arrays.gram_hashes(self._words.hashes(), width)

    def excerpts(
        self, text_idx: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> pa.Array:
        """Extract `length` words at word offset `start` from each text in `text_idx`, as bytes."""
        first_word = self.offsets[text_idx] + start
        starts = self._words.starts[first_word]
        ends = self._words.ends[first_word + length - 1]
        return _extract_slices(self._words.data, starts, ends - starts)


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    flattened = (
        pa.LargeListViewArray.from_arrays(starts, lengths, data).flatten().to_numpy()
    )
    return arrays.binary_array(flattened, arrays.lengths_to_offsets(lengths))


def find_shared_segments(
    corpus: DistinctTexts, units_cls: type[ByteUnits] | type[WordUnits], window: int
) -> DataFrame:
    """Return a materialized table of segments covering all duplicate windows and few unique ones.

    Each segment has the `origin` and `doc_id` of its source text, its own binary `text`, and its
    `place`: the origin plus its offset in units. A window belongs to at most one segment, and
    consecutive candidate windows belong to the same one.
    """
    ngram_size = (window + 1) // 2

    def compute_runs(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
        runs = AnchorRuns(units_cls(chunk["text"]), window, ngram_size)
        origin = chunk["origin"].to_numpy()[runs.text]
        anchor_ids = pa.array(runs.anchor).dictionary_encode().indices.to_numpy()
        is_first = arrays.mark_run_starts(np.maximum.accumulate(anchor_ids))
        # Avoid skew: only an anchor's first run per chunk keeps it; salt the rest, known to be shared.
        salted_keys = arrays.hash_integers(origin + runs.start).view(np.int64)
        return {
            "anchor": np.where(is_first, runs.anchor, salted_keys),
            "origin": origin,
            "start": runs.start.astype(np.int32),
            "count": runs.count.astype(np.int32),
            "shared": (np.bincount(anchor_ids)[anchor_ids] > 1)
            | (runs.first_hit < runs.last_hit),
        }

    def extract_segments(chunk: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        text_idx = chunk["spans"].value_parent_indices().to_numpy()
        start, end = (field.to_numpy() for field in chunk["spans"].flatten().flatten())
        origin = chunk["origin"].to_numpy()[text_idx]
        return {
            "origin": origin,
            "doc_id": chunk["doc_id"].take(text_idx),
            "place": origin + start,
            "text": units_cls(chunk["text"]).excerpts(
                text_idx, start, end - start + window - 1
            ),
        }

    is_duplicate_anchor = count("*").over(Window.partitionBy("anchor")) > 1
    with passing_stages(corpus.index.sparkSession) as persist_result:
        texts = staged(corpus.texts())
        runs = map_row_chunks(
            compute_runs, texts.select("origin", "text"), _RUNS_SCHEMA
        )
        shared_runs = runs.withColumn("elsewhere", is_duplicate_anchor).filter(
            "shared OR elsewhere"
        )
        spans = staged(
            merge_spans(
                shared_runs.selectExpr("origin", "start", "start + count AS end")
            )
        )
        return persist_result(
            map_row_chunks(
                extract_segments, texts.join(spans, "origin"), _SEGMENTS_SCHEMA
            )
        )
