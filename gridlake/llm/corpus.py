"""Exact deduplication and bounded-size sampling of document texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    first,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from gridlake.llm.batches import empty_if_null
from gridlake.operators.hot_groups import sort_into_slices
from gridlake.operators.joins import enriched
from gridlake.storage.scratch import passing_stages, staged

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Wrap `passing_stages` so that each step's shuffle files are deleted once it is materialized.

    A multi-step job then needs disk space for its largest step rather than the sum of all steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with passing_stages(spark) as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest used as a text's shuffle key. Null is treated as empty."""
    return unhex(sha2(empty_if_null(text), 256))


class DistinctTexts:
    """The deduplicated texts of `docs`, assigned global byte offsets in order of minimum `doc_id`.

    Null ids sort last, and ties are broken by digest. Duplicates are combined map-side before any
    shuffle, so a heavily duplicated text does not cause skew.

    Attributes:
        index: one row per text with its `digest`, minimum `doc_id`, number of `copies` and `origin`
            (the global offset of its first byte). Origins are unique, so they also serve as ids.
    """

    def __init__(self, docs: DataFrame):
        self._rows = docs.select(
            col("doc_id").cast("bigint"),
            empty_if_null("text").alias("text"),
            text_digest("text").alias("digest"),
        )
        digest_stats = self._rows.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.max(octet_length("text") + 1).alias("room"),
        )
        sorted_df = sort_into_slices(
            staged(digest_stats), [], [asc_nulls_last("doc_id"), "digest"]
        )
        size = col("room")
        slice_sizes = sorted_df.groupBy("_slice").agg(F.sum(size).alias("room"))
        slice_offsets = slice_sizes.select(
            "_slice", (F.sum(size).over(Window.orderBy("_slice")) - size)
        )
        offset_in_slice = (
            F.sum(size).over(Window.partitionBy("_slice").orderBy("_row")) - size
        )
        with_offsets = sorted_df.join(slice_offsets.toDF("_slice", "start"), "_slice")
        origin = (col("start") + offset_in_slice).alias("origin")
        self.index = staged(with_offsets.select("digest", "doc_id", "copies", origin))

    def texts(self) -> DataFrame:
        """Return each distinct `text` with its `origin` and minimum `doc_id`."""
        deduplicated = self._rows.groupBy("digest").agg(first("text").alias("text"))
        return deduplicated.join(self.index, "digest").select(
            "origin", "doc_id", "text"
        )

    def beside(self, docs: DataFrame, results: DataFrame) -> DataFrame:
        """Join per-text `results`, keyed by `origin`, to `docs`, nesting each document as `row`.

        Rows that duplicate an earlier document's text get null results and are flagged `is_copy`.
        """
        indexed_results = self.index.drop("copies").join(results, "origin", "left")
        keyed_docs = docs.select(
            struct("*").alias("row"), "doc_id", text_digest("text").alias("digest")
        )
        joined = enriched(keyed_docs, indexed_results, "digest", "doc_id")
        return joined.withColumn("is_copy", isnull("origin")).drop(
            "doc_id", "digest", "origin"
        )


def sample_distinct_texts(docs: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct values of `text`, each with its hash as `ticket`.

    The smallest hashes are selected, so the sample does not depend on ids, row order or duplicates.
    Only the hashes are sorted; the selected texts are fetched in a second pass.
    """
    text = empty_if_null("text")
    hashed_texts = docs.select(xxhash64(text).alias("ticket"), text.alias("text"))
    smallest_hashes = (
        hashed_texts.select("ticket").distinct().orderBy("ticket").limit(limit)
    )
    threshold = smallest_hashes.agg(F.max("ticket")).first()[0]
    return hashed_texts.filter(col("ticket") <= lit(threshold)).dropDuplicates(
        ["ticket"]
    )
