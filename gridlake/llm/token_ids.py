"""Token ids in the training file format: little-endian 32-bit integers packed into a binary value.

This lets Spark slice, concatenate and hash sequences without processing individual ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit

from gridlake.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
)
from gridlake.llm.batches import map_column_chunks
from gridlake.settings import require_settings

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Each chunk's lookup scans the whole word cache, so chunks must be large to amortize the cost.
CACHED_CHUNK_BYTES = 4 << 20


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    require_settings(TOKENIZER_DIR=directory)
    return Path(directory) / filename


def pack_ids(*ids: int) -> Column:
    """Pack token ids into a binary literal."""
    return lit(np.array(ids, dtype=ID_TYPE).tobytes())


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids in each packed value."""
    return (length(ids) / ID_BYTES).cast("bigint")


def unpack_ids(ids: Column | str) -> Column:
    """Unpack token ids into an integer array. Null becomes an empty array."""
    return map_column_chunks(id_lists, coalesce(ids, pack_ids()), "array<int>")


def id_lists(ids: pa.Array) -> pa.Array:
    """Convert packed token ids to an Arrow list array."""
    data, offsets = get_bytes_and_offsets(ids)
    return list_array(data.view(ID_TYPE).astype(np.int32), offsets // ID_BYTES)


def pack_id_lists(sequences: Sequence[Sequence[int]]) -> pa.Array:
    """Pack Python lists of token ids into an Arrow binary array."""
    ids = np.fromiter(chain.from_iterable(sequences), dtype=ID_TYPE)
    return binary_array(
        ids, lengths_to_offsets(np.fromiter(map(len, sequences), dtype=np.int64))
    )


class WordCache:
    """Caches token ids by word so that each distinct word is encoded only once per task.

    Args:
        encode: function that returns the packed token ids for each word in an array.
        max_bytes: cache size limit for words and ids. When it is exceeded, the newer half is
            evicted, since frequent words tend to be cached first.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ):
        self._encode = encode
        self._capacity = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return packed token ids per text, where `offsets` are the text boundaries in `words`."""
        while self._words.nbytes + self._ids.nbytes > self._capacity and len(
            self._words
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        cached_count = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        if len(self._words) > cached_count:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._words[cached_count:])]
            )
        data, word_offsets = get_bytes_and_offsets(
            self._ids.take(dict_encoded.indices[cached_count:])
        )
        return binary_array(data, word_offsets[offsets])
