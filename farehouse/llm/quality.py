"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are unigrams and bigrams of words and of word shapes (``Aa,`` or ``A!!``), which generalise to unseen
words. Training follows McMahan et al., "Ad Click Prediction" (2013) on each shard of the examples, and Spark
averages the per-shard updates after every epoch.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from farehouse.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    run_start_mask,
    to_struct_array,
)
from farehouse.llm.runtime import map_text_batches, store
from farehouse.llm.words import WordBatch, combine_hashes, hash_strings, window_hashes
from farehouse.session import materialize_with_metrics

NGRAM_LENGTHS = (1, 2)

# Character class patterns and the symbol that replaces each match in a word shape.
WORD_SHAPE_PATTERNS = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\pN+", "0"))

FEATURES_PER_SHARD = 2_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the classifier.

    ``max_examples`` caps the number of labelled documents; larger inputs are sampled by a hash of the id.
    ``alpha`` and ``beta`` set the per-feature learning rate, and ``l1`` and ``l2`` the regularisation.
    """

    max_examples: int = 50_000
    feature_bits: int = 18
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class _Features(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text. ``slots`` holds the feature indices."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature. Index 0 holds the intercept."""

    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null or empty text uses only the intercept."""
        return map_text_batches(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        offsets, indices, values = _extract_features(texts, len(self.weights))
        return pa.array(
            _sigmoid(
                np.bincount(
                    offsets_to_row_indices(offsets), self.weights[indices] * values
                )
            )
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Fit the classifier on ``docs`` (``doc_id``, ``text``) that have a row in ``labels`` (``doc_id``, ``quality``).

    Null ids and labels other than 0 and 1 are ignored. Multiple labels for a document are averaged.
    With no training examples, every text scores 0.5. The model does not depend on how the input is partitioned.
    """
    size = 1 << settings.feature_bits
    examples, metrics = materialize_with_metrics(
        _build_training_examples(docs, labels, settings),
        store,
        features=F.sum(F.size("slots")),
    )
    state = np.zeros((2, size))
    if metrics["features"]:
        shard = pmod(
            xxhash64("doc_id"), lit(math.ceil(metrics["features"] / FEATURES_PER_SHARD))
        )
        shards = examples.withColumn("shard", shard).groupBy("shard")
        for epoch in range(settings.epochs):
            state = state + _train_epoch(shards, state, settings, epoch)
    return QualityModel(_compute_weights(*state, settings))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, keeping all columns."""
    return docs.filter(model.score("text") >= threshold)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Extract features for labelled documents. The labels are capped, so they are broadcast to avoid shuffling text."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    sampled_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sampled_labels = sampled_labels.orderBy(F.hash("doc_id"), "doc_id").limit(
        settings.max_examples
    )
    featurize = partial(_extract_feature_lists, size=1 << settings.feature_bits)
    features = map_text_batches(
        featurize, "slots array<int>, values array<float>", "text"
    ).alias("features")
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return labelled.select("doc_id", "label", features).select(
        "doc_id", "label", "features.*"
    )


def _train_epoch(
    shards, state: np.ndarray, settings: TrainingSettings, epoch: int
) -> np.ndarray:
    """Run one epoch and return the ``state`` delta, averaging each feature over the shards that updated it."""

    def train_shard(examples: pa.Table) -> pa.Table:
        delta = _run_ftrl_updates(examples, state.copy(), settings, epoch) - state
        indices = np.flatnonzero(delta[1])
        return pa.table(
            {"slot": indices, "pull": delta[0, indices], "squares": delta[1, indices]}
        )

    updates = shards.applyInArrow(train_shard, "slot long, pull double, squares double")
    means = store(
        updates.groupBy("slot").avg("pull", "squares").toDF(*updates.columns)
    ).toArrow()
    indices, *delta = (column.to_numpy() for column in means.columns)
    mean_delta = np.zeros_like(state)
    mean_delta[:, indices] = delta
    return mean_delta


def _run_ftrl_updates(
    examples: pa.Table, state: np.ndarray, settings: TrainingSettings, seed: int
) -> np.ndarray:
    """Update ``state`` (per-feature sums of adjusted and squared gradients) in place, one example at a time."""
    adjusted_grad_sums, squared_grad_sums = state
    labels = examples["label"].to_numpy()
    index_lists = examples["slots"].to_numpy()
    value_lists = examples["values"].to_numpy()
    for row in np.random.default_rng(seed).permutation(
        pc.sort_indices(examples["doc_id"]).to_numpy()
    ):
        indices = index_lists[row]
        values = value_lists[row]
        old_sums = squared_grad_sums[indices]
        weights = _compute_weights(adjusted_grad_sums[indices], old_sums, settings)
        gradient = (_sigmoid(weights @ values) - labels[row]) * values
        squared_grad_sums[indices] = new_sums = old_sums + gradient**2
        adjusted_grad_sums[indices] += (
            gradient
            - (np.sqrt(new_sums) - np.sqrt(old_sums)) / settings.alpha * weights
        )
    return state


def _compute_weights(
    adjusted_grad_sums: np.ndarray,
    squared_grad_sums: np.ndarray,
    settings: TrainingSettings,
) -> np.ndarray:
    """Compute the weights that minimise the regularised loss so far.

    A weight is exactly zero where the magnitude of its adjusted gradient sum is at most ``l1``.
    """
    soft_thresholded = adjusted_grad_sums - np.clip(
        adjusted_grad_sums, -settings.l1, settings.l1
    )
    return -soft_thresholded / (
        (settings.beta + np.sqrt(squared_grad_sums)) / settings.alpha + settings.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _extract_features(texts: pa.Array, size: int) -> _Features:
    """Extract hashed n-gram features, using the square root of relative frequency to normalise for text length."""
    words = WordBatch(texts)
    keys = [np.arange(len(texts)) * size]
    for hashes in _word_and_shape_hashes(words):
        for length in NGRAM_LENGTHS:
            starts = words.window_starts(length)
            high_bits = (window_hashes(hashes, length)[starts] >> np.uint64(32)).astype(
                np.int64
            )
            keys.append(words.rows[starts] * size + 1 + (high_bits * (size - 1) >> 32))
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    rows, indices = np.divmod(keys[run_starts], size)
    frequencies = np.diff(run_starts, append=len(keys)) / np.where(
        indices == 0, 1, np.diff(words.offsets)[rows]
    )
    return _Features(
        np.searchsorted(rows, np.arange(len(texts) + 1)), indices, np.sqrt(frequencies)
    )


def _word_and_shape_hashes(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its shape. A word that repeats the previous word gets a different shape hash."""
    vocab, word_ids = words.vocabulary()
    shapes = vocab
    for pattern, symbol in WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    is_repeat = ~(run_start_mask(word_ids) | run_start_mask(words.rows))
    return hash_strings(vocab)[word_ids], combine_hashes(
        hash_strings(shapes)[word_ids], is_repeat.astype(np.uint64)
    )


def _extract_feature_lists(texts: pa.Array, size: int) -> pa.Array:
    offsets, indices, values = _extract_features(texts, size)
    return to_struct_array(
        slots=to_list_array(offsets, indices.astype(np.int32)),
        values=to_list_array(offsets, values.astype(np.float32)),
    )
