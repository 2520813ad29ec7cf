from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from gridlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from gridlake.llm.queries import find_near_duplicate_classes
from tests.compare import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    load_sample_documents,
    words_of,
)


def brute_force(rows):
    def get_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }

    shingle_sets = [get_shingles(words_of(text)) for _, text in rows]
    adjacency = [
        {n for n, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in shingle_sets
    ]
    for (doc_id, _), neighbours in zip(rows, adjacency):
        component = set(neighbours)
        while (
            expanded := set().union(*(adjacency[n] for n in component))
        ) != component:
            component = expanded
        class_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield doc_id, class_id, len(neighbours) - 1, len(component)


@pytest.fixture(scope="module")
def rows():
    rng = Random(8)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 40_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    near_duplicates = [apply_random_edits(rng, base_text, i % 5) for i in range(90)]
    boundary_texts = "a b c d e f g h", "a b c d e f g h i", "a b c d e f g"
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *near_duplicates,
        *boundary_texts,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    null_or_duplicate_id_rows = [
        (None, base_text),
        (None, "only without an id"),
        (3, "one"),
        (3, "Two\twords"),
    ]
    return [*enumerate(rng.sample(texts, len(texts)), 10), *null_or_duplicate_id_rows]


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.9)]
)
def test_lsh_banding_meets_target_recall_within_hash_budget(threshold, recall):
    bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    assert (
        bands * rows_per_band <= 128
        and 1 - (1 - threshold**rows_per_band) ** bands >= recall
    )


def test_unreachable_recall_raises_value_error():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, hashes=4).banding()


def test_jaccard_join_matches_brute_force_with_small_blocks(spark, rows, as_if_huge):
    actual = values(
        jaccard_join(make_documents(spark, rows), SimilarityConfig(block_texts=16))
    )
    assert Counter(actual) == Counter(brute_force(rows))


@pytest.mark.parametrize("block_texts", [500, 2])
def test_deduplication_keeps_one_row_per_class_with_all_columns(
    spark, rows, block_texts
):
    docs = make_documents(spark, rows * 2)
    deduplicated = drop_near_duplicates(docs, SimilarityConfig(block_texts=block_texts))
    expected_counts = Counter()
    for _, class_id, _, class_size in brute_force(rows):
        expected_counts[class_id] += 1 / class_size
    assert deduplicated.columns == docs.columns
    assert Counter(
        doc_id for (doc_id,) in values(deduplicated, "doc_id")
    ) == pytest.approx(expected_counts)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()


def test_near_duplicate_classes_match_brute_force_on_sample_corpus(spark, small_tables):
    expected = list(brute_force(load_sample_documents(small_tables)))
    assert values(find_near_duplicate_classes(spark, small_tables)) == expected
