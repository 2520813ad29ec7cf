"""Helpers for applying NumPy and Arrow functions to text in size-bounded chunks.

Intermediate arrays are many times larger than the input text. Splitting Spark's batches by size
keeps task memory proportional to the chunk size, or to the longest single text if that is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from gridlake.llm.arrays import mark_run_starts, lengths_to_offsets

CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 2_000


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that split a string or binary array into chunks of about `chunk_bytes`."""
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    is_chunk_start = mark_run_starts(starts // chunk_bytes) | mark_run_starts(
        np.arange(len(values)) // _CHUNK_ROWS
    )
    return (
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_chunk_start).tolist(), len(values)])
    )


def map_column_chunks(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of `values` as an Arrow UDF. `values` must not contain nulls."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch, chunk_bytes):
                yield func(batch[chunk_slice])

    # Marked nondeterministic only to stop the optimizer re-evaluating the costly UDF at each use.
    return arrow_udf(process_batches, return_type).asNondeterministic()(values)


def map_row_chunks(
    func: Callable[[pa.RecordBatch], dict[str, np.ndarray | pa.Array]],
    df: DataFrame,
    schema: str,
) -> DataFrame:
    """Apply `func` to chunks of `df` with `mapInArrow`. `df` must have a `text` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                yield pa.record_batch(func(batch[chunk_slice]))

    return df.mapInArrow(process_batches, schema)
