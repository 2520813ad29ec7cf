from __future__ import annotations

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridlake.llm import packing, queries
from gridlake.llm.packing_plan import (
    iter_exact_fit_combinations,
    fit_repeats,
    plan_layouts,
)
from gridlake.llm.token_ids import (
    WordCache,
    pack_id_lists,
    id_lists,
    unpack_ids,
    resolve_vocabulary_path,
)
from gridlake.llm.word_tokens import tokenize
from gridlake.storage.literals import create_local_dataframe
from tests.compare import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    load_sample_documents,
)


def reference_token_ids(vocabulary_name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_gapless(packed_df, window):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= window
    )
    return sum(token_counts.values()) / (len(token_counts) * window)


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 30_000), "x" * 5_000]
    ids = unpack_ids(tokenize("text", resolve_vocabulary_path(name)))
    actual = sorted(
        make_documents(spark, enumerate(texts)).select("doc_id", ids).collect()
    )
    assert [row[1] for row in actual] == reference_token_ids(name, texts)


def test_word_cache_eviction_does_not_change_token_ids():
    cache = WordCache(
        lambda words: pack_id_lists([[len(word)] for word in words.to_pylist()]), 40
    )
    for batch in range(20):
        words = ["a" * (1 + batch * i % 17) for i in range(6)]
        ids = id_lists(cache.encode(pa.array(words), np.array([0, 0, 6])))
        assert ids.to_pylist() == [[], list(map(len, words))]


def test_fit_repeats_satisfies_least_squares_optimality_conditions():
    combinations = np.array(list(iter_exact_fit_combinations(24, 3)))
    packing_matrix = np.array(
        [np.bincount(sizes, sizes > 0, 25) for sizes in combinations]
    )
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 24)).astype(
        float
    )
    repeats = fit_repeats(combinations, histogram)
    neg_gradient = packing_matrix @ (histogram - repeats @ packing_matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-3
        and abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


def test_plan_layouts_finds_exact_fit_missed_by_greedy_packing():
    layouts = plan_layouts({4: 1000, 3: 2000}, window=10, depth=3, bins=10)
    assert [(dict(layout.copies), layout.repeats) for layout in layouts] == [
        ({3: 2, 4: 1}, 1000)
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 10**11)),
    st.sampled_from([7, 16, 50]),
)
def test_planned_slot_counts_match_histogram(histogram, bins):
    slot_counts = Counter()
    for layout in plan_layouts(histogram, 50, 3, bins):
        assert 0 < layout.tokens <= 50 and layout.repeats > 0
        slot_counts.update(
            {length: n * layout.repeats for length, n in layout.copies.items()}
        )
    assert slot_counts == Counter(histogram)


def test_sequences_contain_each_token_once_for_edge_case_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "twice"), (9, "twice")]
    rows.append((10, generate_text(Random(2), 400)))
    vocabulary = resolve_vocabulary_path(queries.WORD_VOCABULARY)
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(make_documents(spark, rows), vocabulary, 1, 48), 48
    )
    assert_gapless(packed_df, 48)
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed_df, 7, 48).collect()
    }
    actual = Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual.update(
            (piece.doc_id, *indexed_id) for indexed_id in enumerate(ids, piece.start)
        )
    expected = zip(
        rows, reference_token_ids(queries.WORD_VOCABULARY, (text for _, text in rows))
    )
    assert actual == Counter(
        (row[0], *indexed_id)
        for row, ids in expected
        for indexed_id in enumerate([*ids, 1])
    )
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (48 - row.n_tokens)
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding


def test_skewed_lengths_pack_without_padding_and_preserve_other_columns(spark):
    pieces_df = spark.range(5_000).selectExpr(
        "1 AS length", "id AS size", "7 AS offset", "0 AS salt"
    )
    packed_df = packing.pack_pieces(pieces_df, window=100)
    assert assert_gapless(packed_df, 100) == 1
    assert values(packed_df, "size", "salt") == [(i, 0) for i in range(5_000)]


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 2048"):
        packing.pack_pieces(
            create_local_dataframe(spark, [(5,), (length,)], "length int")
        )


def test_empty_input_returns_empty_manifest(spark):
    assert queries.build_packing_manifest(make_documents(spark, [])).isEmpty()


def test_sample_corpus_is_packed_losslessly_with_little_padding(spark, medium_tables):
    docs = dict(load_sample_documents(medium_tables))
    ids_by_doc = dict(
        zip(docs, reference_token_ids(queries.WORD_VOCABULARY, docs.values()))
    )
    packed_df = queries.pack_documents(spark, medium_tables)
    assert assert_gapless(packed_df, 2048) > 0.99
    assert values(packed_df, "doc_id", "start", "ids_crc32", "doc_tokens") == [
        (
            doc_id,
            start,
            crc32(np.array([*ids, 1], "<u4")[start : start + 2048]),
            len(ids) + 1,
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids) + 1, 2048)
    ]
