"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation labels toxic texts but rarely non-toxic ones. Given the class prior, the loss on negatives
is estimated as the loss on unlabelled texts minus the prior times the loss on positives. Keeping
this estimate non-negative prevents overfitting (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode_outer,
    lit,
    log,
    sort_array,
    when,
)

from gridlake.llm.arrays import list_array, offsets_to_parent_indices
from gridlake.llm.batches import map_column_chunks, empty_if_null
from gridlake.llm.corpus import sample_distinct_texts
from gridlake.llm.linear import minimise_with_adam, sigmoid
from gridlake.llm.words import Words
from gridlake.storage.literals import create_local_dataframe
from gridlake.storage.scratch import passing_stages, staged

# Feature selection threshold for the likelihood-ratio test (one-sided p-value of about 0.001).
_MIN_LIKELIHOOD_RATIO = 10.0

# Word prefixes of these byte lengths are also features, so rare word forms share a weight.
_STEM_BYTES = (5, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the presence of selected words and stems, identified by hash."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1, where 0.5 or more means likely toxic.

        Features are binary, so a word has the same weight regardless of text length. Null and
        empty texts get the same score as a text with no vocabulary words.
        """

        def score_chunk(texts: pa.Array) -> pa.Array:
            hashes, offsets = _hash_words_and_stems(texts)
            vocabulary_idx = pc.index_in(hashes, pa.array(self.words))
            feature_idx = vocabulary_idx.fill_null(-1).to_numpy()
            flat_idx = (
                offsets_to_parent_indices(offsets) * len(self.words) + feature_idx
            )[feature_idx >= 0]
            row_idx, feature_idx = np.divmod(
                np.unique(flat_idx), max(1, len(self.words))
            )
            margins = self.bias + np.bincount(
                row_idx, self.weights[feature_idx], len(texts)
            )
            return pa.array(sigmoid(margins))

        return map_column_chunks(score_chunk, empty_if_null(text), "double")


def fit_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    toxic_sample_size: int = 10_000,
    unlabelled_sample_size: int = 30_000,
    vocabulary_size: int = 2_000,
) -> ToxicityModel:
    """Train a model on the `text` column of two DataFrames; no other column is read.

    Args:
        toxic_df: confirmed toxic texts. If empty, the model flags nothing.
        unlabelled_df: unfiltered texts, including toxic ones. If empty, the model flags nothing.
        prior: fraction of the unlabelled texts that are toxic.
        toxic_sample_size, unlabelled_sample_size: maximum distinct texts sampled from each input.
        vocabulary_size: maximum number of word and stem features. Together with the sample sizes,
            it bounds the data collected to the driver, regardless of text length.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must lie between 0 and 1, not {prior}")
    spark = toxic_df.sparkSession
    toxic_sample_df = sample_distinct_texts(toxic_df, toxic_sample_size).withColumn(
        "toxic", lit(True)
    )
    unlabelled_sample_df = sample_distinct_texts(
        unlabelled_df, unlabelled_sample_size
    ).withColumn("toxic", lit(False))
    hashes = array_distinct(
        map_column_chunks(_to_word_hash_lists, col("text"), "array<bigint>")
    )
    with passing_stages(spark):
        train_df = staged(
            toxic_sample_df.union(unlabelled_sample_df).select(
                "toxic", "ticket", hashes.alias("words")
            )
        )
        label_counts = {True: 0, False: 0} | dict(
            train_df.groupBy("toxic").count().collect()
        )
        occurrences_df = train_df.select(
            "toxic", "ticket", explode_outer("words").alias("word")
        )
        if not (prior and label_counts[True] and label_counts[False]):
            return ToxicityModel(np.empty(0, dtype=np.int64), np.empty(0), -np.inf)
        words = _select_discriminative_words(
            occurrences_df, label_counts[True], label_counts[False], vocabulary_size
        )
        vocabulary_df = create_local_dataframe(
            spark, list(enumerate(words)), "feature int, word bigint"
        )
        by_example = occurrences_df.join(
            broadcast(vocabulary_df), "word", "left"
        ).groupBy("toxic", "ticket")
        table = by_example.agg(
            sort_array(collect_list("feature")).alias("features")
        ).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("ticket", "ascending")])
    weights = minimise_risk(
        table["features"], table["toxic"].to_numpy(), prior, len(words)
    )
    return ToxicityModel(
        np.array(words, dtype=np.int64), weights[:-1], float(weights[-1])
    )


def classify_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or overwrite `score` and `predicted` (1 if the score is at least `threshold`, else 0).

    Texts are scored in full, and identical texts get the same score. All rows are returned,
    including duplicates.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that `classify_toxicity` would flag, leaving the columns unchanged."""
    return docs.filter(model.score("text") < threshold)


def minimise_risk(
    features: pa.Array,
    is_toxic: np.ndarray,
    prior: float,
    num_features: int,
    l1_strength: float = 0.02,
    dropout: float = 0.3,
) -> np.ndarray:
    """Minimise the non-negative PU risk and return `num_features` weights followed by the bias.

    `features` holds the feature indices of each example. The sigmoid loss is a smooth approximation
    of the 0-1 loss. Weights are non-negative, with an L1 penalty per unit equal to `l1_strength`
    false negatives. Each step masks a `dropout` fraction of the features, so that each toxic word
    becomes predictive on its own even though most examples contain several.
    """
    row_idx = pc.list_parent_indices(features).to_numpy()
    feature_idx = pc.list_flatten(features).to_numpy().astype(np.int64)
    positive_coefs = is_toxic * prior / is_toxic.sum()
    negative_coefs = ~is_toxic / (~is_toxic).sum() - positive_coefs
    penalty = l1_strength * prior / is_toxic.sum()
    rng = np.random.default_rng(0)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        keep_mask = rng.random(len(row_idx), dtype=np.float32) >= dropout
        scores = sigmoid(
            weights[-1]
            + np.bincount(row_idx, weights[feature_idx] * keep_mask, len(is_toxic))
        )
        # A negative-class risk below zero indicates overfitting, so use gradient ascent on it.
        score_grads = (
            negative_coefs - positive_coefs
            if negative_coefs @ scores >= 0
            else -negative_coefs
        )
        margin_grads = score_grads * scores * (1 - scores)
        return np.append(
            np.bincount(feature_idx, margin_grads[row_idx] * keep_mask, num_features)
            + penalty,
            margin_grads.sum(),
        )

    initial_weights = np.append(
        np.zeros(num_features), np.log(prior / max(1 - prior, 1e-6))
    )
    return minimise_with_adam(
        compute_gradient,
        initial_weights,
        steps=400,
        rate=0.2,
        floor=np.append(np.zeros(num_features), -np.inf),
    )


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word and stem hashes, and each text's offset into it."""
    words = Words.folded(texts)
    hashes = np.tile(words.hashes(), (1 + len(_STEM_BYTES), 1))
    for hash_row, stem_bytes in zip(hashes[1:], _STEM_BYTES):
        word_idx, stem_hashes = words.stem_hashes(stem_bytes)
        hash_row[word_idx] = stem_hashes
    return hashes.T.ravel().view(np.int64), words.offsets * len(hashes)


def _to_word_hash_lists(texts: pa.Array) -> pa.Array:
    return list_array(*_hash_words_and_stems(texts))


def _select_discriminative_words(
    occurrences_df: DataFrame, toxic_count: int, unlabelled_count: int, limit: int
) -> list[int]:
    """Select the words most overrepresented in toxic texts, using a likelihood-ratio test."""
    toxic_freq = count_if("toxic")
    unlabelled_freq = count_if(~col("toxic"))
    pooled_rate = (toxic_freq + unlabelled_freq) / (toxic_count + unlabelled_count)

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    ratio = sum(
        g_test_term(observed, total * pooled_rate)
        + g_test_term(total - observed, total * (1 - pooled_rate))
        for observed, total in (
            (toxic_freq, toxic_count),
            (unlabelled_freq, unlabelled_count),
        )
    )
    one_sided_ratio = when(toxic_freq > toxic_count * pooled_rate, ratio).alias("ratio")
    ratios_df = (
        occurrences_df.dropna(subset="word").groupBy("word").agg(one_sided_ratio)
    )
    significant_df = ratios_df.filter(col("ratio") >= _MIN_LIKELIHOOD_RATIO)
    return [
        row.word
        for row in significant_df.orderBy(desc("ratio"), "word").limit(limit).collect()
    ]
