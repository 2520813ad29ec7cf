from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from gridlake.llm import quality, queries, toxicity
from gridlake.llm.corpus import sample_distinct_texts
from tests.compare import values
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    junk,
    generate_text,
)


def with_labels(spark, scores, folder):
    return scores.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    ).toPandas()


def test_sample_is_bounded_and_invariant_to_duplicates_and_order(spark):
    texts = [str(i) for i in range(50)]
    sample = values(sample_distinct_texts(make_documents(spark, enumerate(texts)), 10))
    docs_with_duplicates = make_documents(spark, enumerate(texts[::-1] + ["7"] * 500))
    assert (
        len(sample) == 10
        and values(sample_distinct_texts(docs_with_duplicates, 10)) == sample
    )


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(4)
    accuracies = np.array([0.97, 0.95, 0.9, 0.9, 0.8, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.8
    votes = np.where(
        rng.random((50_000, 6)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.1] = quality.ABSTAIN
    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.05)
    assert np.mean((model.posterior(votes) > 0.5) == true_labels[:, 0]) > 0.95


def test_quality_predictions_match_unseen_labels(spark, medium_tables):
    scored = with_labels(
        spark, queries.compute_quality_scores(spark, medium_tables), medium_tables
    )
    assert scored.keep[scored.quality == 1].mean() > 0.99
    assert scored.keep[scored.quality == 0].mean() < 0.05


def test_quality_model_handles_unseen_edge_case_duplicate_and_long_texts(spark):
    rng = Random(5)
    corpus = [generate_text(rng, 80) for _ in range(300)] + [
        junk(rng, 80) for _ in range(60)
    ]
    model = quality.fit_quality_model(
        make_documents(spark, enumerate([*corpus, *EDGE_CASE_TEXTS]))
    )
    text_with_spam_suffix = generate_text(rng, 500) + " BUY!! NOW!!" * 100_000
    good = [generate_text(rng, 60), generate_text(rng, 200_000)]
    bad = [junk(rng, 60), text_with_spam_suffix]
    rows = [*enumerate(good + bad + [None, "", " \n"]), (None, good[0]), (0, good[0])]
    docs = make_documents(spark, rows).withColumn("keep", lit("replaced"))
    classified = quality.classify_quality(docs, model)
    assert classified.columns == [*docs.columns, "quality_score"]
    expected_ids = [(0,), (0,), (1,), (None,)]
    assert values(classified.where("keep"), "doc_id") == expected_ids
    assert values(quality.drop_low_quality(docs, model), "doc_id") == expected_ids
    assert set(values(classified.where("doc_id > 3"), "quality_score")) == {(0.0,)}


def test_quality_filter_keeps_clean_corpus_and_handles_empty_input(spark):
    rng = Random(6)
    clean_docs = make_documents(
        spark, enumerate(generate_text(rng, 3 + i) for i in range(90))
    )
    assert quality.drop_low_quality(clean_docs).count() == 90
    assert quality.classify_quality(make_documents(spark, [])).isEmpty()


def test_risk_minimisation_corrects_for_unlabelled_positives():
    positives = [[0, 1]] * 10
    unlabelled = [[0, 1]] * 300 + [[1]] * 400 + [[]] * 300
    features = pa.array(positives + unlabelled)
    is_toxic = np.arange(1_010) < 10
    toxic_weight, neutral_weight, bias = toxicity.minimise_risk(
        features, is_toxic, 0.3, 2
    )
    assert bias + toxic_weight + neutral_weight > 2 and bias + neutral_weight < -2


def test_toxicity_model_handles_unseen_edge_case_duplicate_and_long_texts(spark):
    rng = Random(7)
    toxic_texts = [
        apply_random_edits(rng, generate_text(rng, 50), 2, INSULTS) for _ in range(100)
    ]
    corpus = [
        *toxic_texts,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 50) for _ in range(400)),
    ]
    train_dfs = make_documents(spark, enumerate(toxic_texts[:50])), make_documents(
        spark, enumerate(corpus)
    )
    model = toxicity.fit_toxicity_model(*train_dfs, prior=0.2)
    unseen_toxic = ["“Nitwit!”", generate_text(rng, 200_000) + " You DUNCE."]
    rows = [
        *enumerate([*unseen_toxic, generate_text(rng, 200_000), *EDGE_CASE_TEXTS]),
        (None, unseen_toxic[0]),
    ] * 2
    docs = make_documents(spark, rows).withColumn("score", lit("replaced"))
    scores = values(
        toxicity.classify_toxicity(docs, model), "doc_id", "predicted", "score", "row"
    )
    assert [row[0] for row in scores if row[1]] == [0, 0, 1, 1, None, None]
    assert len(scores) == len(rows) and all(
        0 <= row[2] <= 1 and row[3] == "mine" for row in scores
    )
    assert toxicity.drop_toxic(docs, model).count() == len(rows) - 6


def test_toxicity_model_flags_unseen_variant_of_insult(spark):
    rng = Random(14)
    # Each synthetic variant is unique, so the model can only learn their shared stem.
    toxic_texts = [
        f"{generate_text(rng, 50)} {INSULTS[0]}{suffix}" for suffix in range(100)
    ]
    corpus = [*toxic_texts, *(f"{generate_text(rng, 50)} block" for _ in range(400))]
    train_dfs = make_documents(spark, enumerate(toxic_texts[:50])), make_documents(
        spark, enumerate(corpus)
    )
    model = toxicity.fit_toxicity_model(*train_dfs, prior=0.2)
    docs = make_documents(
        spark, enumerate(["Blockheads!", "a block", "blocks of flats"])
    )
    assert values(toxicity.drop_toxic(docs, model), "doc_id") == [(1,), (2,)]


def test_toxicity_model_flags_nothing_without_positive_examples(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = toxicity.fit_toxicity_model(empty_docs, docs, prior=0.1)
    assert set(
        values(toxicity.classify_toxicity(docs, model), "score", "predicted")
    ) == {(0.0, 0)}
    assert toxicity.classify_toxicity(empty_docs, model).isEmpty()


def test_toxicity_predictions_match_held_out_labels(spark, large_tables):
    scored = with_labels(
        spark, queries.compute_toxicity_scores(spark, large_tables), large_tables
    )
    held_out = scored[scored.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_tables):
    docs = queries.read_documents(spark, small_tables)
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    model = queries.train_toxicity_model(docs, labels)
    flipped_model = queries.train_toxicity_model(
        docs, labels.withColumn("toxic", flipped_label)
    )
    assert (
        len(model.weights) and model.weights.tolist() == flipped_model.weights.tolist()
    )
