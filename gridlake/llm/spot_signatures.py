"""Fingerprint the main text of a document using only Spark SQL functions.

A spot signature is a stop word plus the chain of content words that follows it. Menus, lists and
captions have few stop words, so the signatures capture an article rather than the surrounding
boilerplate (Theobald, Siddharth and Paepcke, "SpotSigs", SIGIR 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    conv,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gridlake.llm.batches import empty_if_null
from gridlake.llm.spans import let
from gridlake.llm.words import COMMON_WORDS
from gridlake.operators.joins import null_safe_join
from gridlake.storage.scratch import staged

# Tolerance on the pruning bounds, so that rounding cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9


def spot_signatures(
    text: Column | str,
    anchors: Sequence[str] = COMMON_WORDS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted set of 64-bit signatures of each full text, ignoring case and punctuation.

    A signature hashes one of the `anchors` with the next `chain` content words, taken at a stride
    of `distance`. Chains are truncated at the end of the text. The set is never empty: if a text
    has no anchors, every word is used as one, and if it has no words, the text itself is hashed.
    Null is treated as an empty string.
    """

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        chain_words = (
            get(content_words, start + (n * distance - 1)) for n in range(1, chain + 1)
        )
        return xxhash64(anchor, *chain_words)

    def build_signatures(words: Column) -> Column:
        def build_from_anchors(anchor_positions: Column) -> Column:
            def hash_anchor_chains(content_words: Column) -> Column:
                """Hash each chain. Anchor `n` at `pos` is preceded by `pos - n` content words."""
                return transform(
                    anchor_positions,
                    lambda pos, n: hash_chain(words[pos], content_words, pos - n),
                )

            anchor_signatures = let(
                F.filter(words, lambda word: ~word.isin(*anchors)), hash_anchor_chains
            )
            fallback_signatures = transform(
                words, lambda word, pos: hash_chain(word, words, pos + 1)
            )
            signatures = when(F.size(anchor_positions) > 0, anchor_signatures).when(
                F.size(words) > 0, fallback_signatures
            )
            return signatures.otherwise(array(xxhash64(empty_if_null(text))))

        positions = transform(
            words, lambda word, pos: when(word.isin(*anchors), pos).otherwise(-1)
        )
        return let(array_remove(positions, -1), build_from_anchors)

    words = regexp_extract_all(
        lower(empty_if_null(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return sort_array(array_distinct(let(words, build_signatures)))


def fingerprint(signatures: Column | str) -> Column:
    """Serialise signatures as space-separated base-36 numbers. Equal sets give equal strings."""
    return array_join(transform(signatures, lambda sig: conv(F.hex(sig), 16, 36)), " ")


def length_bucket(signatures: Column | str, threshold: float) -> Column:
    """Bucket sets by size so that pairs meeting `threshold` are at most one bucket apart."""
    return floor(F.log(F.size(signatures)) / (1e3 * _EPSILON - log(threshold)))


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below `threshold`.

    The intersection is skipped when the set sizes alone rule out meeting the threshold.
    """
    sizes = F.size(left), F.size(right)

    def compute_similarity(overlap: Column) -> Column:
        similarity = overlap / (sizes[0] + sizes[1] - overlap)
        return when(similarity >= threshold, similarity).otherwise(0.0)

    passes_length_filter = least(*sizes) >= greatest(*sizes) * (threshold - _EPSILON)
    return when(
        passes_length_filter,
        let(F.size(array_intersect(left, right)), compute_similarity),
    ).otherwise(0.0)


def assign_fingerprint_classes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `signatures` and `class_id`, the smallest id with the same set.

    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    `class_id` is null only if every id in the class is null.
    """
    doc_signatures = staged(
        docs.select("doc_id", spot_signatures("text").alias("signatures"))
    )
    classes = doc_signatures.groupBy("signatures").agg(
        F.min("doc_id").alias("class_id")
    )
    return null_safe_join(doc_signatures, classes, "inner", ["signatures"])


def find_similar_classes(classes: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of classes from `assign_fingerprint_classes` whose similarity meets `threshold`.

    Returns `class_id` < `other_id` and their Jaccard similarity as `likeness`. Pairs from
    `find_candidate_pairs` are verified on their full sets. If different texts share an id and
    therefore a `class_id`, each is compared and the highest similarity is kept. Null classes are
    excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    sets = (
        classes.filter("doc_id = class_id").select("class_id", "signatures").distinct()
    )
    sets = staged(sets.withColumn("set_id", monotonically_increasing_id()))
    other_sets = sets.toDF("other_id", "others", "other_set")
    candidates = (
        find_candidate_pairs(sets, threshold)
        .join(sets, "set_id")
        .join(other_sets, "other_set")
    )
    scored_pairs = candidates.filter("class_id != other_id").select(
        least("class_id", "other_id").alias("class_id"),
        greatest("class_id", "other_id").alias("other_id"),
        jaccard_similarity("signatures", "others", threshold).alias("likeness"),
    )
    max_similarity = F.max("likeness").alias("likeness")
    return (
        scored_pairs.filter("likeness > 0")
        .groupBy("class_id", "other_id")
        .agg(max_similarity)
    )


def find_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Find pairs `set_id` < `other_set` whose `signatures` may meet the similarity `threshold`.

    Set ids must be unique. Three filters prune pairs without false negatives. The length filter
    joins only sets in the same or adjacent length buckets. The prefix filter joins only on each
    set's rarest signatures, of which any qualifying pair must share one. The positional filter
    requires both sets to have enough signatures from their rarest shared one onwards to meet the
    threshold.
    """
    occurrences = sets.select("set_id", explode("signatures").alias("signature"))
    with_counts = null_safe_join(
        occurrences, occurrences.groupBy("signature").count(), "inner", ["signature"]
    )
    by_frequency = sort_array(collect_list(struct("count", "signature"))).alias(
        "ranked"
    )
    ranked = (
        with_counts.groupBy("set_id")
        .agg(by_frequency)
        .withColumn("size", F.size("ranked"))
    )
    size = col("size")
    prefix = F.slice(
        "ranked", 1, size - ceil(size * (threshold - _EPSILON)).cast("int") + 1
    )
    bucket = length_bucket("ranked", threshold).alias("own")
    shared_signatures = ranked.select(
        "set_id", bucket, size, posexplode(prefix)
    ).filter("col.count > 1")
    suffix_size = (size - col("pos")).alias("rest")
    postings = staged(
        shared_signatures.select("set_id", "own", "col.signature", size, suffix_size)
    )

    probes = postings.select("*", explode(array("own", col("own") + 1)).alias("length"))
    index = postings.toDF(
        "other_set", "length", "signature", "other_size", "other_rest"
    )
    matches = null_safe_join(probes, index, "inner", ["length", "signature"])
    max_overlap = least("rest", "other_rest")
    passes_positional_filter = max_overlap >= (
        size + col("other_size") - max_overlap
    ) * (threshold - _EPSILON)
    pairs = matches.filter("length > own OR set_id < other_set").filter(
        passes_positional_filter
    )
    ordered_ids = least("set_id", "other_set"), greatest("set_id", "other_set")
    return pairs.select(*ordered_ids).distinct().toDF("set_id", "other_set")
