"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Each word is split into characters. Every adjacent pair that forms a piece is a merge candidate. The
highest-scoring candidate, leftmost on ties, is merged and the new adjacent pairs are considered,
until no candidates remain. The sentencepiece library provides the vocabulary, normaliser and
decoder, and is used to verify each batch of encoded words.
"""

from __future__ import annotations

from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce
from sentencepiece import SentencePieceProcessor

from gridlake.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from gridlake.llm.batches import iter_chunk_slices, map_column_chunks, empty_if_null
from gridlake.llm.token_ids import (
    CACHED_CHUNK_BYTES,
    ID_TYPE,
    WordCache,
    pack_id_lists,
    pack_ids,
)

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
_NO_PIECE = -1

# Words up to this many characters use vectorised merging; longer ones are faster with a heap each.
_MAX_VECTORIZED_LENGTH = 48


def encode(text: Column | str, model_file: str | Path, verify: bool = True) -> Column:
    """Encode each full text as binary-packed token ids, wrapped in the BOS and EOS ids.

    A null or empty text yields only those two ids. With `verify`, the task fails if the library
    would encode any word differently, which can happen for models with user-defined symbols. The
    result is a column expression and does not depend on other rows or columns.
    """
    codec = _Codec(model_file, verify)
    return map_column_chunks(
        codec.encode, empty_if_null(text), "binary", CACHED_CHUNK_BYTES
    )


def decode(ids: Column | str, model_file: str | Path) -> Column:
    """Decode binary-packed token ids. Null becomes an empty string; invalid bytes become U+FFFD."""
    return map_column_chunks(
        _Codec(model_file).decode, coalesce(ids, pack_ids()), "string"
    )


def round_trip(
    text: Column | str, model_file: str | Path, verify: bool = True
) -> Column:
    """Run `encode` and `decode` in one pass, returning a struct of `ids` and `decoded`."""
    codec = _Codec(model_file, verify)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return map_column_chunks(
        encode_and_decode,
        empty_if_null(text),
        "ids binary, decoded string",
        CACHED_CHUNK_BYTES,
    )


class _Codec:
    """Encodes and decodes chunks of texts inside a task."""

    def __init__(self, model_file: str | Path, verify: bool = True):
        self._library = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        self._merges = _MergeRules(self._library)
        self._verify = verify
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = map(self._library.normalize, texts.cast(pa.binary()).to_pylist())
        data, offsets = get_bytes_and_offsets(pa.array(list(normalized), pa.binary()))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[offsets] = True
        if not self._merges.span_words:
            is_boundary[_find_space_run_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).view(pa.string())
        ids = self._cache.encode(words, np.searchsorted(boundaries, offsets))
        bos, eos, separator = pack_id_lists(
            [[self._library.bos_id()], [self._library.eos_id()], []]
        )
        return pc.binary_join_element_wise(bos, ids, eos, separator)

    def decode(self, ids: pa.Array) -> pa.Array:
        id_lists = (
            np.frombuffer(row, dtype=ID_TYPE).tolist() for row in ids.to_pylist()
        )
        return pa.array(
            [self._library.decode(row) if row else "" for row in id_lists], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = self._merges.encode(words)
        if self._verify:
            # Words with a leading space and no trailing one concatenate without cross-word merges.
            joinable = pc.and_not(
                pc.starts_with(words, _SPACE_MARKER), pc.ends_with(words, _SPACE_MARKER)
            )
            self._check(words.filter(joinable), ids.filter(joinable), line_bytes=500)
            self._check(
                words.filter(pc.invert(joinable)), ids.filter(pc.invert(joinable)), 1
            )
        return ids

    def _check(self, words: pa.Array, ids: pa.Array, line_bytes: int) -> None:
        """Verify `ids` against the library. It prepends a space, so a lone space is skipped."""
        word_bytes, word_offsets = get_bytes_and_offsets(words)
        id_bytes, id_offsets = get_bytes_and_offsets(ids)
        dummy_prefix = self._library.normalize("a").removesuffix("a")
        for line in iter_chunk_slices(words, line_bytes):
            text = (
                word_bytes[word_offsets[line.start] : word_offsets[line.stop]]
                .tobytes()
                .decode()
            )
            actual_ids = (
                id_bytes[id_offsets[line.start] : id_offsets[line.stop]]
                .view(ID_TYPE)
                .tolist()
            )
            if text != dummy_prefix and actual_ids != self._library.encode(
                text.removeprefix(dummy_prefix)
            ):
                raise ValueError(
                    f"the sentencepiece library encodes {text[:200]!r} differently"
                )


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of space markers in normalised UTF-8 bytes."""
    first, second, third = _SPACE_MARKER.encode()
    spaces = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return spaces[np.diff(spaces, prepend=-4) != 3]


class _MergeRules:
    """BPE merge rules. A symbol is a piece id, or vocab size + code point for unknown characters.

    Attributes:
        span_words: whether any piece crosses a word boundary.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self._size = processor.get_piece_size()
        self._bytes = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(processor.is_byte(self._bytes.tolist())):
            raise ValueError(
                "the vocabulary must fall back on bytes for unknown characters"
            )
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = (
            piece_id
            for piece_id in range(self._size)
            if not any(check(piece_id) for check in reserved_checks)
        )
        vocab = {processor.id_to_piece(piece_id): piece_id for piece_id in ids}
        self.span_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocab
        )
        self._scores = np.array(
            [*map(processor.get_score, range(self._size)), -np.inf], np.float32
        )
        self._edge = self._size + _NUM_CODE_POINTS

        def to_symbol(text: str) -> int | None:
            return vocab.get(text, self._size + ord(text) if len(text) == 1 else None)

        self._characters = _IntLookupTable(
            {ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1}
        )
        splits = (
            (to_symbol(text[:pos]), to_symbol(text[pos:]), piece_id)
            for text, piece_id in vocab.items()
            for pos in range(1, len(text))
        )
        self._pairs = {
            a << 32 | b: piece_id
            for a, b, piece_id in splits
            if a is not None and b is not None
        }
        self._pair_table = _IntLookupTable(self._pairs)

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode normalised words as binary-packed token ids."""
        utf32_bytes = (
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32_bytes, dtype="<u4").astype(np.int64)
        char_ids = self._characters[code_points]
        symbols = np.where(char_ids == _NO_PIECE, self._size + code_points, char_ids)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        merged_lengths = self._merge_in_step(symbols, starts, lengths)
        for i in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            merged = self._merge_by_heap(symbols[starts[i] :][: lengths[i]].tolist())
            symbols[starts[i] :][: len(merged)], merged_lengths[i] = merged, len(merged)
        return self._spelled(
            symbols[concat_ranges(starts, merged_lengths)],
            lengths_to_offsets(merged_lengths),
        )

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge all short words in place and return each word's remaining symbol count.

        Words with the same symbol count form the rows of one matrix, and their merge candidates
        the rows of another. Each iteration applies one merge per row, after which the words that
        started one symbol shorter are added to the batch.
        """
        merged_lengths = lengths.copy()
        max_length = min(_MAX_VECTORIZED_LENGTH, lengths.max())
        active_words = np.empty(0, dtype=np.int64)
        state, candidates = (
            np.empty((0, max_length + padding), dtype=np.int64) for padding in (2, 1)
        )
        for width in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_rows = np.full((len(new_words), width + 2), self._edge)
            new_rows[:, 1:-1] = symbols[starts[new_words, None] + np.arange(width)]
            active_words = np.concatenate([active_words, new_words])
            state = np.vstack([state, new_rows])
            candidates = np.vstack(
                [candidates, self._pair_table[new_rows[:, :-1] << 32 | new_rows[:, 1:]]]
            )

            best_pos = self._scores[candidates].argmax(axis=1)
            piece_ids = candidates[np.arange(len(active_words)), best_pos]
            done = piece_ids == _NO_PIECE
            symbols[starts[active_words[done], None] + np.arange(width)] = state[
                done, 1:-1
            ]
            merged_lengths[active_words[done]] = width

            keep_mask = (np.arange(width + 2) != best_pos[:, None]) & ~done[:, None]
            state = state[keep_mask].reshape(-1, width + 1)
            candidates = candidates[keep_mask[:, :-1]].reshape(-1, width)
            active_words = active_words[~done]
            best_pos = best_pos[~done]
            piece_ids = piece_ids[~done]
            rows = np.arange(len(active_words))
            state[rows, best_pos] = piece_ids
            candidates[rows, best_pos - 1] = self._pair_table[
                state[rows, best_pos - 1] << 32 | piece_ids
            ]
            candidates[rows, best_pos] = self._pair_table[
                piece_ids << 32 | state[rows, best_pos + 1]
            ]
        return merged_lengths

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        """Merge one word of any length using a heap. Stale entries are skipped when popped."""
        symbols: list[int | None] = [self._edge, *word, self._edge]
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))
        heap: list[tuple[float, int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            left, right = symbols[pos], symbols[next_pos[pos]]
            if (piece_id := self._pairs.get(left << 32 | right)) is not None:
                heappush(
                    heap, (-float(self._scores[piece_id]), pos, left, right, piece_id)
                )

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            _, pos, left, right, piece_id = heappop(heap)
            if symbols[pos] == left and symbols[next_pos[pos]] == right:
                symbols[pos], symbols[next_pos[pos]] = piece_id, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols[1:-1] if symbol is not None]

    def _spelled(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Convert symbols to token ids, using UTF-8 byte fallback for unknown characters."""
        code_points = symbols - self._size
        widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
        ids = np.repeat(symbols, widths)
        fallback_bytes = "".join(
            map(chr, code_points[code_points >= 0].tolist())
        ).encode()
        ids[ids >= self._size] = self._bytes[
            np.frombuffer(fallback_bytes, dtype=np.uint8)
        ]
        return binary_array(ids.astype(ID_TYPE), lengths_to_offsets(widths)[offsets])


class _IntLookupTable:
    """Vectorised lookup table with integer keys. Missing keys map to `_NO_PIECE`."""

    def __init__(self, entries: dict[int, int]):
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), _NO_PIECE])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys.ravel())].reshape(keys.shape)
