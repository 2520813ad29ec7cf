"""Helpers for text spans: structs with a zero-based `start` and an exclusive `end`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating or copying `value` once even if a nested lambda uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted `spans` array per `origin`.

    Each group covers a single text, so it is never larger than the original input row.
    """
    window_spec = Window.partitionBy("origin").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = col("reached").isNull() | (col("start") > col("reached"))

    def collect_at_span_starts(col_name: str) -> Column:
        return sort_array(collect_list(when(is_span_start, col(col_name))))

    ends = array_append(collect_at_span_starts("reached"), F.max("end"))
    spans = arrays_zip(collect_at_span_starts("start"), ends).cast(_SPANS_TYPE)
    return (
        ranges.withColumn("reached", prev_max_end)
        .groupBy("origin")
        .agg(spans.alias("spans"))
    )


def get_spans_to_remove(size: Column, window: int) -> Column:
    """Return `spans`, or one span over the whole text if `is_copy` and `size` >= `window`."""
    full_span = array(struct(lit(0), size)).cast(_SPANS_TYPE)
    spans = when(col("is_copy") & (size >= window), full_span).otherwise(col("spans"))
    return coalesce(spans, array().cast(_SPANS_TYPE))


def map_gaps(
    spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(position, length)` to each gap `spans` leave in `size` units (1-based)."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size)
    return zip_with(starts, ends, lambda start, end: func(start + 1, end - start))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    zero = lit(0).cast("bigint")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
