"""Weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions (labellers) vote on every text. Expectation-maximisation estimates
each labeller's accuracy from their agreement (Dawid and Skene, 1979). The resulting soft labels
train a linear model on hashed words and word shapes, which also scores texts on which the labellers
abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from gridlake.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    mark_run_starts,
    hash_integers,
    offsets_to_parent_indices,
)
from gridlake.llm.batches import map_column_chunks, empty_if_null
from gridlake.llm.corpus import sample_distinct_texts
from gridlake.llm.linear import minimise_with_adam, sigmoid
from gridlake.llm.words import COMMON_WORDS, Words

JUNK, CLEAN, ABSTAIN = range(3)

# Below this word count, the ratios are too noisy to label a text as junk.
_SHORT_TEXT_WORDS = 15


@dataclass(frozen=True)
class Rule:
    """Inclusive clean and junk ranges for a `measure`, a metric averaged over a text's words."""

    measure: str
    clean: tuple[float, float]
    junk: tuple[float, float]


# A labeller votes junk if any rule indicates junk, clean if all indicate clean, or else abstains.
Labeller = Sequence[Rule]

# Several labellers detect each kind of junk, so that their agreement is informative.
LABELLERS = (
    (Rule("with_symbols", (0, 0.1), (0.25, 1)), Rule("stuttered", (0, 0.05), (0.2, 1))),
    (
        Rule("ordinary", (0.8, 1), (0, 0.6)),
        Rule("in_repeated_pair", (0, 0.3), (0.6, 1)),
    ),
    (Rule("common", (0.15, 0.6), (0, 0.06)), Rule("in_capitals", (0, 0.1), (0.4, 1))),
    (Rule("without_letters", (0, 0.1), (0.3, 1)), Rule("letters", (3, 10), (15, inf))),
    (
        Rule("ends_sentence", (0.02, 0.3), (0.6, 1)),
        Rule("in_repeated_pair", (0, 0.5), (0.8, 1)),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The clean-class prior and the vote probabilities `confusion[labeller, true_label, vote]`."""

    clean_share: float
    confusion: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return each labeller's probability of voting correctly when it does not abstain."""
        return self.confusion.diagonal(axis1=1, axis2=2) @ [
            1 - self.clean_share,
            self.clean_share,
        ]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the clean-class probability for each row of votes, ignoring abstentions."""
        likelihood_ratios = self.confusion[:, CLEAN] / self.confusion[:, JUNK]
        log_ratios = np.column_stack(
            [np.log(likelihood_ratios), np.zeros(len(likelihood_ratios))]
        )
        total_log_ratio = log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        return sigmoid(
            total_log_ratio + np.log(self.clean_share / (1 - self.clean_share))
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear model on hashed features, with the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score each text from 0 (junk) to 1 (clean prose). Null and blank texts score 0."""

        def score_chunk(texts: pa.Array) -> pa.Array:
            extractor = _TextFeatures(texts)
            margins = (extractor.features(len(self.weights)) * self.weights).sum(
                axis=1
            ) + self.bias
            return pa.array(np.where(extractor.word_counts > 0, sigmoid(margins), 0.0))

        return map_column_chunks(score_chunk, empty_if_null(text), "double")


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 10_000,
    num_buckets: int = 1024,
) -> QualityModel:
    """Fit a quality model on the `text` column of `docs`; no other column is read.

    The label model is fitted on all distinct texts, so duplicates count only once. Only the count
    of each vote pattern is collected to the driver. The scorer is fitted on at most `sample_size`
    distinct texts with `num_buckets` features each. A model fitted on no text accepts everything.
    """

    def compute_votes(texts: pa.Array) -> pa.Array:
        return _pack_matrix_rows(_TextFeatures(texts).votes(labellers))

    def build_training_rows(texts: pa.Array) -> pa.Array:
        extractor = _TextFeatures(texts)
        matrices = extractor.votes(labellers), extractor.features(num_buckets)
        return _pack_matrix_rows(np.hstack(matrices, dtype=np.float16))

    text = empty_if_null("text")
    votes_df = docs.select(
        xxhash64(text), map_column_chunks(compute_votes, text, "binary").alias("votes")
    )
    vote_counts = votes_df.distinct().groupBy("votes").count().collect()
    counts, patterns = _unpack_matrix_rows(
        [(count, votes) for votes, count in vote_counts], np.uint8, len(labellers)
    )
    label_model = fit_label_model(patterns, counts)

    training_row = map_column_chunks(build_training_rows, col("text"), "binary").alias(
        "row"
    )
    sample = (
        sample_distinct_texts(docs, sample_size)
        .select("ticket", training_row)
        .collect()
    )
    _, rows = _unpack_matrix_rows(sample, np.float16, len(labellers) + num_buckets)
    votes, features = np.hsplit(rows.astype(np.float32), [len(labellers)])
    weights = _fit_scorer(features, label_model.posterior(votes.astype(np.int64)))
    return QualityModel(label_model, weights[:-1], float(weights[-1]))


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score` and `keep` columns, replacing any existing columns with those names.

    A model is fitted on `docs` unless one is given. Texts are scored in full, and identical texts
    get the same score. Null and blank texts are rejected. All rows are returned, including
    duplicates.
    """
    scored = docs.withColumn(
        "quality_score", (model or fit_quality_model(docs)).score("text")
    )
    return scored.withColumn("keep", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that `classify_quality` would keep, leaving the columns unchanged."""
    return docs.filter((model or fit_quality_model(docs)).score("text") >= threshold)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit a label model to vote `patterns`, weighted by `counts`, with expectation-maximisation.

    Any pattern with a junk vote is initialised as junk. Pseudocounts that favour correct votes keep
    all odds finite and prevent label switching when the corpus contains only one class.
    """
    pseudocounts = np.array([[2.0, 2.0], [0.25, 3.75]])
    one_hot_votes = np.eye(3, 2)[patterns]
    clean_probs = (patterns != JUNK).all(axis=1).astype(float)
    for _ in range(max_iter):
        weights = np.stack([1 - clean_probs, clean_probs], axis=1) * counts[:, None]
        vote_counts = np.einsum("pt,plv->ltv", weights, one_hot_votes) + pseudocounts
        clean_prior = (weights[:, CLEAN].sum() + 2) / (counts.sum() + 3)
        model = LabelModel(
            float(clean_prior), vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        prev_probs = clean_probs
        clean_probs = model.posterior(patterns)
        if np.allclose(prev_probs, clean_probs, rtol=0, atol=1e-8):
            break
    return model


def _fit_scorer(
    features: np.ndarray, soft_labels: np.ndarray, l2: float = 0.02
) -> np.ndarray:
    """Fit a logistic regression on soft labels. The last returned weight is the bias."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(features @ weights[:-1].astype(np.float32) + weights[-1])
            - soft_labels
        )
        return np.append(
            errors.astype(np.float32) @ features + l2 * weights[:-1], errors.sum()
        )

    return minimise_with_adam(
        gradient, np.zeros(features.shape[1] + 1), steps=300, rate=0.3
    )


def _pack_matrix_rows(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_matrix_rows(
    rows: list[tuple[int, bytes]], dtype: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack (key, packed row) pairs into a key array and a matrix, sorted for determinism."""
    rows = sorted(rows)
    matrix = np.frombuffer(b"".join(row for _, row in rows), dtype=dtype).reshape(
        -1, width
    )
    return np.array([key for key, _ in rows]), matrix


class _TextFeatures:
    """Extracts labeller votes and scorer features from a chunk of texts."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        encoded = words.strings().dictionary_encode()
        self._spellings = encoded.dictionary
        self._words = encoded.indices.to_numpy().astype(np.int64)
        self._texts = offsets_to_parent_indices(words.offsets)
        self.word_counts = np.diff(words.offsets)

        prev_words = np.where(mark_run_starts(self._texts), -1, np.roll(self._words, 1))
        self._stuttered = self._words == prev_words
        bigrams = (prev_words + 1) * len(self._spellings) + self._words
        encoded_bigrams = pa.array(
            hash_integers(bigrams) + self._texts.astype(np.uint64)
        ).dictionary_encode()
        self._in_repeated_pair = ~mark_run_starts(
            np.maximum.accumulate(encoded_bigrams.indices.to_numpy())
        )

    def measures(self) -> dict[str, np.ndarray]:
        """Return the per-text mean of each word-level metric."""

        def matches(pattern: str) -> np.ndarray:
            is_match = pc.match_substring_regex(self._spellings, pattern)
            return is_match.to_numpy(zero_copy_only=False)[self._words]

        word_metrics = {
            "with_symbols": matches(r"[#$%&*+<=>@\\^_{|}~]|[!?]{2}"),
            "ordinary": matches(r"^\pP?(\pL[\p{Ll}\p{Lo}\pM'’-]*|\pN+)[)\"”]?\pP?$"),
            "without_letters": ~matches(r"\pL"),
            "in_capitals": matches(r"\p{Lu}{2}"),
            "common": matches(rf"(?i)^({'|'.join(COMMON_WORDS)})\pP?$"),
            "ends_sentence": matches(r"[.!?]$"),
            "letters": pc.utf8_length(self._spellings).to_numpy()[self._words],
            "stuttered": self._stuttered,
            "in_repeated_pair": self._in_repeated_pair,
        }
        sizes = np.maximum(1, self.word_counts)
        return {
            name: np.bincount(self._texts, values, len(sizes)) / sizes
            for name, values in word_metrics.items()
        }

    def votes(self, labellers: Sequence[Labeller]) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        measures = self.measures()
        votes = np.full(
            (len(self.word_counts), len(labellers)), ABSTAIN, dtype=np.uint8
        )
        has_words = self.word_counts > 0
        has_min_words = self.word_counts >= _SHORT_TEXT_WORDS

        def in_range(rule: Rule, bounds: tuple[float, float]) -> np.ndarray:
            return measures[rule.measure] == measures[rule.measure].clip(*bounds)

        for column, rules in zip(votes.T, labellers):
            column[
                np.all([in_range(rule, rule.clean) for rule in rules], axis=0)
                & has_words
            ] = CLEAN
            column[
                np.any([in_range(rule, rule.junk) for rule in rules], axis=0)
                & has_min_words
            ] = JUNK
        return votes

    def features(self, num_buckets: int) -> np.ndarray:
        """Return square-root frequencies of hashed words and word shapes, half the buckets each.

        A word shape replaces letters and digits with their character classes. The last two buckets
        count consecutive duplicate words and repeated bigrams. Smoothing shrinks the features of
        very short texts.
        """
        hash_buckets = num_buckets // 2 - 1

        def hash_to_buckets(terms: pa.Array) -> np.ndarray:
            return (Words(terms).hashes() % hash_buckets).astype(np.int64)[self._words]

        row_offsets = self._texts * num_buckets
        flat_indices = (
            row_offsets + hash_to_buckets(self._spellings),
            row_offsets
            + hash_to_buckets(_to_word_shapes(self._spellings))
            + hash_buckets,
            row_offsets[self._stuttered] + 2 * hash_buckets,
            row_offsets[self._in_repeated_pair] + 2 * hash_buckets + 1,
        )
        counts = np.bincount(
            np.concatenate(flat_indices), minlength=len(self.word_counts) * num_buckets
        )
        frequencies = counts.reshape(-1, num_buckets) / (
            self.word_counts[:, None] + _SHORT_TEXT_WORDS
        )
        return np.sqrt(frequencies, dtype=np.float32)


def _to_word_shapes(words: pa.Array) -> pa.Array:
    """Map words to their shapes: `Aa,` for "Word,", `A!` for "STOP!!" and `0.0` for "3.14"."""
    char_classes = np.arange(256, dtype=np.uint8)
    for (first, last), char_class in {
        "09": "0",
        "AZ": "A",
        "az": "a",
        "\x80\xff": "a",
    }.items():
        char_classes[ord(first) : ord(last) + 1] = ord(char_class)
    data, offsets = get_bytes_and_offsets(words)
    data = char_classes[data]
    is_run_start = mark_run_starts(data)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return binary_array(data[run_starts], np.searchsorted(run_starts, offsets))
