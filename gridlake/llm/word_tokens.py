"""Tokenization with a `tokenizers` vocabulary, encoding word by word where possible."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from gridlake.llm.arrays import binary_array
from gridlake.llm.batches import iter_chunk_slices, map_column_chunks, empty_if_null
from gridlake.llm.token_ids import CACHED_CHUNK_BYTES, ID_TYPE, WordCache, pack_id_lists
from gridlake.llm.words import Words

_PROBE_TEXT = "  It's a\tprobe,\r\n of \x0bwhite\x0c space:  12 3. "
_SEPARATOR = "^"
_LINE_BYTES = 2_000


def tokenize(text: Column | str, tokenizer_file: str | Path) -> Column:
    """Tokenize each full text into packed token ids, without adding special tokens.

    Null is treated as empty. The tokenizer file is read on the driver. If the tokenizer discards
    whitespace, each distinct word is encoded once per task, which is several times faster.
    Otherwise, texts are encoded whole.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_word_batch(words: list[str]) -> pa.Array:
        """Encode words as one string to reduce call overhead, unless any contains the separator."""
        ids = np.array(
            encode([f" {_SEPARATOR} ".join(["", *words, ""])])[0], dtype=ID_TYPE
        )
        separator_positions = np.flatnonzero(ids == separator_ids[0])
        if len(separator_positions) != len(words) + 1:
            return pack_id_lists(encode(words))
        return binary_array(
            np.delete(ids, separator_positions),
            separator_positions - np.arange(len(separator_positions)),
        )

    def encode_words(words: pa.Array) -> pa.Array:
        batches = (
            words[batch_slice].to_pylist()
            for batch_slice in iter_chunk_slices(words, _LINE_BYTES)
        )
        return pa.concat_arrays([encode_word_batch(batch) for batch in batches])

    def encode_with_cache(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        return cache.encode(words.strings(), words.offsets)

    probe_ids, separator_ids, *per_word_ids = encode(
        [_PROBE_TEXT, _SEPARATOR, *_PROBE_TEXT.split()]
    )
    if probe_ids != sum(per_word_ids, []) or len(separator_ids) != 1:
        return map_column_chunks(
            lambda texts: pack_id_lists(encode(texts.to_pylist())),
            empty_if_null(text),
            "binary",
        )
    cache = WordCache(encode_words)
    return map_column_chunks(
        encode_with_cache, empty_if_null(text), "binary", CACHED_CHUNK_BYTES
    )
