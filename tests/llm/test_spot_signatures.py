from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest

from gridlake.llm import spot_signatures as spots
from gridlake.llm.words import COMMON_WORDS
from gridlake.storage.literals import create_local_dataframe
from tests.compare import values
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    get_query_plan,
    generate_text,
)


def reference_signatures(text, chain=2, distance=1):
    words = re.findall(r"\w+", (text or "").lower())
    anchors = [pos for pos, word in enumerate(words) if word in COMMON_WORDS] or range(
        len(words)
    )
    following_words = (
        [w for w in words[pos + 1 : pos + 99] if w not in COMMON_WORDS]
        for pos in anchors
    )
    chains = (content[distance - 1 :: distance][:chain] for content in following_words)
    return {(words[pos], *content) for pos, content in zip(anchors, chains)} or {
        text or ""
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("shape", [{}, {"chain": 3, "distance": 2}])
def test_signature_jaccard_similarity_matches_reference(spark, capsys, shape):
    rng = Random(11)
    article = generate_text(rng, 80)
    long_text = generate_text(rng, 20_000)
    pairs = [
        (article, f"Home | Shop | Login\n{article.upper()}"),
        (article, apply_random_edits(rng, article, 5)),
        (long_text, f"{long_text[:-300]} {article}"),
        ("red green blue", "red green pink blue"),
        ("end of the", "End, of the!"),
        (None, ""),
        ("!!!", "???"),
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = create_local_dataframe(spark, rows, "n int, a string, b string")
    left, right = (spots.spot_signatures(name, **shape) for name in "ab")
    same_fingerprint = spots.fingerprint(left) == spots.fingerprint(right)
    scores_df = pairs_df.select(
        "n",
        spots.jaccard_similarity(left, right),
        spots.jaccard_similarity(left, right, 0.9),
        same_fingerprint,
    )
    expected = [
        jaccard(reference_signatures(a, **shape), reference_signatures(b, **shape))
        for a, b in pairs
    ]
    assert values(scores_df) == [
        (n, j, j if j >= 0.9 else 0, j == 1) for n, j in enumerate(expected)
    ]
    assert expected[0] == 1 and 0.9 < expected[2] < 1
    assert not re.search("Python|Pandas|Arrow", get_query_plan(scores_df, capsys))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_partitioning_and_pruning_preserve_all_similar_pairs(spark, threshold):
    rng = Random(12)
    bases = [generate_text(rng, 90) for _ in range(4)]
    texts = [
        apply_random_edits(rng, base, n % 4)[: 600 - 25 * n]
        for base in bases
        for n in range(15)
    ]
    rows = [*enumerate([*texts, *texts[:3], None, ""]), (0, texts[0]), (None, texts[1])]
    class_ids = {}
    for doc_id, text in rows:
        class_ids.setdefault(frozenset(reference_signatures(text)), doc_id)
    classes_df = spots.assign_fingerprint_classes(make_documents(spark, rows))
    members = [
        (doc_id, class_ids[frozenset(reference_signatures(text))])
        for doc_id, text in rows
    ]
    assert sorted(values(classes_df, "doc_id", "class_id"), key=str) == sorted(
        members, key=str
    )
    scored_pairs = (
        (class_ids[a], class_ids[b], jaccard(a, b))
        for a, b in combinations(class_ids, 2)
    )
    expected = sorted(pair for pair in scored_pairs if pair[2] >= threshold)
    assert (
        len(expected) > 20
        and values(spots.find_similar_classes(classes_df, threshold)) == expected
    )


def test_distinct_texts_with_same_doc_id_keep_their_matches(spark):
    rng = Random(15)
    article = generate_text(rng, 200)
    unrelated = generate_text(rng, 900)
    near_duplicate = f"{article} The end."
    extended = f"{article} The end of the story."
    rows = [(1, article), (1, unrelated), (1, near_duplicate), (2, extended)]
    max_similarity = max(
        jaccard(reference_signatures(text), reference_signatures(extended))
        for text in (article, near_duplicate)
    )
    classes_df = spots.assign_fingerprint_classes(make_documents(spark, rows))
    assert values(spots.find_similar_classes(classes_df)) == [(1, 2, max_similarity)]


def test_candidate_pairs_exclude_sets_sharing_only_a_template(spark):
    template = list(range(-8, 0))
    rows = [(n, [*template, 2 * n, 2 * n + 1]) for n in range(60)] + [
        (60, [*template, 0, 999])
    ]
    signatures_df = create_local_dataframe(
        spark, rows, "set_id bigint, signatures array<bigint>"
    )
    assert values(spots.find_candidate_pairs(signatures_df, 0.8)) == [(0, 60)]


def test_empty_input_returns_no_rows(spark):
    assert spots.find_similar_classes(
        spots.assign_fingerprint_classes(make_documents(spark, []))
    ).isEmpty()
