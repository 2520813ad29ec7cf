"""Test byte- and word-level substring deduplication against brute-force implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import inf
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.definitions import get_definition_sql
from gridlake.llm import queries, suffix_dedup
from gridlake.llm.anchors import ByteUnits, AnchorRuns
from gridlake.llm.substring_dedup import (
    compact_paths,
    extract_edge_occurrences,
    remove_repeated_passages,
)
from gridlake.llm.suffix_dedup import remove_repeated_bytes, rank_repeated_suffixes
from gridlake.llm.words import Words
from gridlake.storage.literals import create_local_dataframe
from gridlake.storage.scratch import staged
from tests.compare import assert_same_rows, run_sql, values
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sha256_hex,
    make_documents,
    apply_random_edits,
    generate_text,
    positions_to_spans,
    words_of,
)

FAST_SETTINGS = settings(max_examples=200, deadline=None, database=None)


def cut_bytes(rows, length):
    seen, results = set(), {}
    sorted_rows = sorted(
        set(rows), key=lambda row: (nulls_last_key(row[0]), sha256_hex(row[1] or ""))
    )
    for doc_id, text in sorted_rows:
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(data[start : start + length])
        retained = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        results[doc_id, text] = tuple(positions_to_spans(removed)), retained
    return [(row[0], *results[row]) for row in rows]


def remove_repeated_words(rows, ngram_size):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(ngram_size))))

    min_doc_id = defaultdict(lambda: inf)
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(words_of(text)):
            min_doc_id[ngram] = min(min_doc_id[ngram], nulls_last_key(doc_id))
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            pos
            for pos, ngram in enumerate_ngrams(words)
            if min_doc_id[ngram] < nulls_last_key(doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(ngram_size)}
        retained = tuple(word for pos, word in enumerate(words) if pos not in removed)
        yield doc_id, len(words), tuple(positions_to_spans(removed)), retained


def nulls_last_key(doc_id):
    return inf if doc_id is None else doc_id


@pytest.fixture(scope="module")
def rows():
    rng = Random(9)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, base, i % 4) for i in range(20)),
        *(
            f"{generate_text(rng, length)}\n{passage}\t{generate_text(rng, 5)}"
            for length in range(20)
        ),
        *(" ".join(rng.choices("aé", k=length)) for length in range(0, 200, 7)),
        *("x" * length for length in (99, 100, 101, 700)),
        *(
            f"{generate_text(rng, 3)} {'la ' * 90}{generate_text(rng, 3)}"
            for _ in range(3)
        ),
        passage.replace(" ", " \n"),
        f"{long_text} {long_text[-900:]}",
        apply_random_edits(rng, long_text, 30),
    ]
    id_edge_cases = [
        (None, base),
        (None, f"{passage} end"),
        (4, passage),
        (4, passage),
        (-(2**60), base),
    ]
    return [*enumerate(rng.sample(texts, len(texts))), *id_edge_cases]


@FAST_SETTINGS
@given(st.lists(st.text("ab \n\x00é", max_size=40), min_size=1, max_size=5))
def test_words_match_reference_and_hash_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    actual = words.strings().to_pylist()
    assert [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [*map(words_of, texts)]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@FAST_SETTINGS
@given(
    st.lists(st.text("ab", max_size=60), min_size=1, max_size=4),
    st.integers(1, 14),
    st.data(),
)
def test_duplicate_windows_share_an_anchor_at_distinct_positions(texts, window, data):
    ngram_size = data.draw(st.integers(1, window))
    bounded = data.draw(st.booleans())
    runs = AnchorRuns(ByteUnits(pa.array(texts)), window, ngram_size, bounded)
    occurrences = defaultdict(list)
    for run_id, (text_index, start, count) in enumerate(
        zip(runs.text, runs.start, runs.count)
    ):
        for pos in range(start, start + count):
            occurrences[texts[text_index][pos : pos + window]].append(run_id)
    expected = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    assert {
        substring: len(run_ids) for substring, run_ids in occurrences.items()
    } == expected
    for run_ids in occurrences.values():
        hits = {
            (runs.text[i], hit[i])
            for i in run_ids
            for hit in (runs.first_hit, runs.last_hit)
        }
        assert len(set(runs.anchor[run_ids])) == 1 and (
            len(run_ids) == 1 or len(hits) > 1
        )


def test_prefix_doubling_ranks_tied_suffixes_in_byte_order(spark):
    text = b"mississippi mississauga"
    fragments_df = create_local_dataframe(
        spark, [(0, 0, text)], "origin bigint, place bigint, text binary"
    )
    actual = values(
        rank_repeated_suffixes(fragments_df, 3, seed_length=1),
        "rank",
        "place",
        "earliest",
    )
    prefixes = [text[pos : pos + 3] for pos in range(len(text) - 2)]
    tied = sorted(
        (prefix, pos)
        for pos, prefix in enumerate(prefixes)
        if prefixes.count(prefix) > 1
    )
    assert [row[1:] for row in actual] == [
        (pos, prefixes.index(prefix)) for prefix, pos in tied
    ]


def test_prefix_doubling_does_not_stage_every_occurrence_of_frequent_prefix(
    spark, monkeypatch
):
    def stage_and_count(df):
        row_counts.append((staged_df := staged(df)).count())
        return staged_df

    row_counts, positions = [], range(0, 100_000, 200)
    monkeypatch.setattr(suffix_dedup, "staged", stage_and_count)
    rows = [(pos, pos, bytes(range(109))) for pos in positions]
    fragments_df = create_local_dataframe(
        spark, rows, "origin bigint, place bigint, text binary"
    ).repartition(3)
    actual = values(
        rank_repeated_suffixes(fragments_df, 100, seed_length=32), "place", "earliest"
    )
    assert actual == [
        (pos + offset, offset) for pos in positions for offset in range(10)
    ]
    assert max(row_counts) <= len(rows)


def test_removes_substring_frequent_in_one_batch_and_unique_in_another(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 40})
    configure({"spark.sql.shuffle.partitions": 1})
    rng = Random(4)
    passage = generate_text(rng, 60)[:101]
    rows = [
        (doc_id, f"{generate_text(rng, 9)}{doc_id}{passage}{doc_id}")
        for doc_id in range(41)
    ]
    deduped_df = remove_repeated_bytes(make_documents(spark, rows))
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_df.collect()
    ]
    assert sorted(actual) == cut_bytes(rows, 100)


@pytest.mark.parametrize("length, seed_length", [(100, 32), (23, 6)])
def test_remove_repeated_bytes_matches_brute_force(spark, rows, length, seed_length):
    docs = make_documents(spark, rows)
    deduped_df = remove_repeated_bytes(docs, length, seed_length)
    assert deduped_df.columns == docs.columns
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(cut_bytes(rows, length))


def test_compacted_paths_end_where_texts_diverge(spark):
    texts = b"s a b c d e f t", b"u a b c d e f v", b"w a b c d x", b"y z y z y"
    rows = [(100 * i, 100 * i, text) for i, text in enumerate(texts)]
    fragments_df = create_local_dataframe(
        spark, rows, "origin bigint, place bigint, text binary"
    )
    assert values(
        compact_paths(extract_edge_occurrences(fragments_df, 2)), "n_edges"
    ) == [(2,), (3,)]


@pytest.mark.parametrize("window", [13, 3])
def test_remove_repeated_passages_matches_brute_force(spark, rows, window):
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.removed)),
            tuple(words_of(row.text)),
        )
        for row in remove_repeated_passages(
            make_documents(spark, rows), window
        ).collect()
    ]
    assert Counter(actual) == Counter(remove_repeated_words(rows, window))


def test_remove_repeated_passages_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, "\n x\t\ta  b\nc  y\n"), (3, None), (4, "a b c")]
    deduped_df = remove_repeated_passages(make_documents(spark, rows), window=3)
    assert values(deduped_df, "doc_id", "text", "origin") == [
        (1, "a b c", "mine"),
        (2, "\n x\t\ty\n", "mine"),
        (3, None, "mine"),
        (4, "", "mine"),
    ]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).isEmpty()


def test_byte_report_matches_brute_force_on_sample_corpus(spark, small_tables):
    docs = dict(corpora.load_sample_documents(small_tables))
    assert values(queries.build_repeated_byte_report(spark, small_tables)) == [
        (
            doc_id,
            size := len(docs[doc_id].encode()),
            size - len(retained),
            len(spans),
            sha256_hex(retained),
        )
        for doc_id, spans, retained in cut_bytes(list(docs.items()), 100)
    ]


def test_passage_report_matches_sql_definition(spark, medium_tables):
    expected = run_sql(get_definition_sql("repeated_passage_report"), medium_tables)
    assert_same_rows(queries.repeated_passage_report(spark, medium_tables), expected)
