"""Vectorized word splitting into flat arrays, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlake.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    sliding_uint64,
    hash_integers,
    lengths_to_offsets,
    concat_ranges,
)

# Articles, prepositions, conjunctions, pronouns and forms of "to be" and "to have".
FUNCTION_WORDS = {
    "en": "a an and are as at be by for from had has have in is it not of on or that the this to "
    "was were with",
    "de": "als auf das dem den der des die ein eine für hat im in ist mit nicht sich sind und von "
    "war zu",
    "es": "al con de del el en es la las lo los no para por que se son su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sont sur un une",
}
COMMON_WORDS = tuple(
    sorted({word for words in FUNCTION_WORDS.values() for word in words.split()})
)


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def _is_lowercase_or_digit(data: np.ndarray) -> np.ndarray:
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    return is_lowercase | (data >= 0x80) | ((data >= ord("0")) & (data <= ord("9")))


class Words:
    """Splits texts into maximal runs of word bytes, by default on ASCII whitespace.

    Attributes:
        data: the concatenated UTF-8 bytes of all texts.
        starts, ends: the byte offsets of each word in `data`.
        offsets: the index of each text's first word, followed by the total word count.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = _is_non_whitespace,
    ):
        self.data, text_offsets = get_bytes_and_offsets(texts)
        self._inside = is_word_byte(self.data)
        continues_word = np.zeros(len(self.data) + 1, dtype=bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric words."""
        cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        return cls(pc.utf8_lower(cleaned_texts), _is_lowercase_or_digit)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        return binary_array(self.data[self._inside], offsets).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        blocks = sliding_uint64(self.data)

        def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return blocks[starts] << (8 * np.maximum(0, starts + 8 - ends)).astype(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = hash_integers(read_blocks(self.starts, self.ends)) + lengths.astype(
            np.uint64
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        block_idx = concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_integers(
            read_blocks(self.starts[word_idx] + 8 * block_idx, self.ends[word_idx])
            ^ hash_integers(block_idx)
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def stem_hashes(self, stem_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the first `stem_bytes` bytes (at most 8) of each word, skipping shorter words.

        Returns the word indices and their hashes.
        """
        word_idx = np.flatnonzero(self.ends - self.starts >= stem_bytes)
        stems = sliding_uint64(self.data)[self.starts[word_idx]] << np.uint64(
            8 * (8 - stem_bytes)
        )
        return word_idx, hash_integers(stems)
