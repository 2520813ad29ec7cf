"""Deduplicate passages across documents by compacting a de Bruijn graph.

Each n-gram of `window` words is an edge from its first `window - 1` words to its last `window - 1`.
Among the edges shared by multiple texts, a passage is a path along which no text enters, leaves or
ends. Each such path is compacted into one row, as in genome assembly, and then verified against the
text at each occurrence, so that edge hash collisions cannot cause a false match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lead,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from gridlake.llm.anchors import WordUnits, find_shared_segments
from gridlake.llm.arrays import concat_ranges
from gridlake.llm.batches import empty_if_null, map_row_chunks
from gridlake.llm.corpus import DistinctTexts, text_digest, working_space
from gridlake.llm.spans import let, merge_spans, map_gaps, get_spans_to_remove
from gridlake.operators.joins import null_safe_join
from gridlake.storage.scratch import staged

_WHITESPACE_PATTERN = r"[ \t-\r]"
_WORD_PATTERN = r"[^ \t-\r]+"


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from each `text` all `window`-word n-grams that also occur under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation. Matches are found on the
    original input, and repeats within a single document are kept. Each word is removed with its
    trailing whitespace; the rest of the text is unchanged, and a null text stays null.

    Every row is returned with its updated `text`, its original `n_words` and the `removed` word
    spans, replacing any existing columns with those names. Rows with the same id are not
    deduplicated against each other, and null ids sort last.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    distinct_texts = DistinctTexts(docs)
    with working_space(docs.sparkSession) as materialize:
        segments = find_shared_segments(distinct_texts, WordUnits, window)
        occurrences = staged(extract_edge_occurrences(segments, window))
        path_starts = null_safe_join(
            occurrences, staged(compact_paths(occurrences)), "inner", ["edge"]
        )
        spans = materialize(merge_spans(_verify_repeats(path_starts, segments, window)))

    rows = distinct_texts.beside(docs, spans)
    rows = rows.withColumn(
        "n_words", regexp_count(empty_if_null("row.text"), lit(_WORD_PATTERN))
    )
    rows = rows.withColumn("removed", get_spans_to_remove(col("n_words"), window))
    updated_row = (
        col("row")
        .withField("text", _remove_word_spans(col("row.text"), col("removed")))
        .withField("n_words", col("n_words").cast("bigint"))
        .withField("removed", col("removed"))
    )
    return rows.select(updated_row.alias("row")).select("row.*")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to single spaces and trim. Null becomes an empty string."""
    return trim(
        regexp_replace(
            empty_if_null(text), rf"{_WHITESPACE_PATTERN}{{2,}}|[\t-\r]", " "
        )
    )


def extract_edge_occurrences(segments: DataFrame, window: int) -> DataFrame:
    """Return each `edge` hash with its `origin`, segment start (`stretch`) and position (`place`)."""

    def extract_edges(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
        words = WordUnits(chunk["text"])
        edge_counts = np.maximum(0, np.diff(words.offsets) - window + 1)
        segment_starts = chunk["place"].to_numpy()
        return {
            "edge": words.gram_hashes(window)[
                concat_ranges(words.offsets[:-1], edge_counts)
            ].view(np.int64),
            "origin": np.repeat(chunk["origin"].to_numpy(), edge_counts),
            "stretch": np.repeat(segment_starts, edge_counts),
            "place": concat_ranges(segment_starts, edge_counts),
        }

    schema = "edge bigint, origin bigint, stretch bigint, place bigint"
    return map_row_chunks(extract_edges, segments, schema)


def compact_paths(occurrences: DataFrame) -> DataFrame:
    """Return the first `edge` and `n_edges` of each maximal nonbranching path shared by texts.

    Each endpoint of an edge is keyed by a hash of the positions at which the edge passes through
    it. Two edges therefore connect only if the first is always followed by the second and the
    second is always preceded by the first. An edge connects to at most one other at each end, so
    the joins have no hot keys.
    """
    edges = occurrences.groupBy("edge").agg(
        F.min("origin").alias("origin"),
        F.min("place").alias("place"),
        (F.max("origin") > F.min("origin")).alias("is_shared"),
        bit_xor(xxhash64("place")).alias("tail"),
        bit_xor(xxhash64(col("place") + 1)).alias("head"),
    )
    edges = staged(edges.filter("is_shared").drop("is_shared"))
    first_edges = edges.join(
        edges.select(col("head").alias("tail")), "tail", "left_anti"
    )
    last_edges = edges.join(
        edges.select(col("tail").alias("head")), "head", "left_anti"
    )
    # A path is contiguous in the first text containing it, so its endpoints sort as adjacent rows.
    endpoints = first_edges.select("origin", "place", "edge").unionByName(
        last_edges.select("origin", "place"), allowMissingColumns=True
    )
    window_spec = Window.partitionBy("origin").orderBy("place", asc_nulls_last("edge"))
    n_edges = lead("place").over(window_spec) - col("place") + 1
    return endpoints.select("edge", n_edges.cast("int").alias("n_edges")).dropna(
        subset="edge"
    )


def _verify_repeats(
    path_starts: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Return the word ranges where a path's text matches its text under a smaller `doc_id`."""
    offset = (col("place") - col("stretch")).cast("int").alias("offset")
    span = struct(offset, (col("n_edges") + window - 1).alias("size"))
    segment_spans = path_starts.groupBy("stretch").agg(
        collect_list(span).alias("visits")
    )

    def add_digests(words: Column) -> Column:
        def compute_digest(span: Column) -> Column:
            return text_digest(
                array_join(F.slice(words, span.offset + 1, span.size), " ")
            )

        return transform(
            "visits", lambda span: span.withField("digest", compute_digest(span))
        )

    words = split(col("text").cast("string"), f"{_WHITESPACE_PATTERN}+")
    candidates = segments.join(
        segment_spans.withColumnRenamed("stretch", "place"), "place"
    )
    candidates = candidates.select(
        "origin", "doc_id", "place", inline(let(words, add_digests))
    )
    start = col("place") - col("origin") + col("offset")
    bounds = start.alias("start"), (start + col("size")).alias("end")
    passages = staged(candidates.select("digest", "origin", "doc_id", *bounds))
    sources = passages.groupBy("digest").agg(F.min("doc_id").alias("source"))
    duplicates = null_safe_join(passages, sources, "inner", ["digest"]).filter(
        "NOT doc_id <=> source"
    )
    return duplicates.select("origin", "start", "end")


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        return flatten(
            map_gaps(spans, size(words), lambda pos, n: F.slice(words, pos, n))
        )

    indent = regexp_extract(text, f"^{_WHITESPACE_PATTERN}*", 0)
    words = regexp_extract_all(text, lit(f"{_WORD_PATTERN}{_WHITESPACE_PATTERN}*"), 0)
    return when(
        size(spans) > 0, concat_ws("", indent, let(words, get_remaining_words))
    ).otherwise(text)
