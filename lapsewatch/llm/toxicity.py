"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., KDD 2013), whose per-coordinate learning
rates suit rare words and whose L1 penalty gives sparse weights. Features record presence rather
than frequency, so a long text can't dilute an insult. A feature's value grows with its log-count
ratio (Wang and Manning, ACL 2012), which avoids overfitting to the many neutral words in a few
toxic texts.

In each epoch, every shard of the training data updates its own copy of the optimizer state, and
the deltas are summed. Tasks are stateless between epochs, so they are safe to retry.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, pmod, when, xxhash64

from lapsewatch.llm.arrays import (
    combine,
    sizes_to_row_indices,
    run_start_mask,
    iter_text_chunks,
)
from lapsewatch.llm.corpus import select_id_and_text
from lapsewatch.llm.words import PUNCTUATION_BYTES, WHITESPACE, Words
from lapsewatch.operators.sampling import exact_sample_filter
from lapsewatch.storage.scratch import checkpoint, materialize

# Words use separate hash buckets to avoid collisions with the far more numerous word pairs.
_WORD_BUCKETS, _PAIR_BUCKETS = 1 << 22, 1 << 21
_BIAS_INDEX = _WORD_BUCKETS + _PAIR_BUCKETS
NUM_FEATURES = _BIAS_INDEX + 1
# Distance between the words of a pair: 1 for bigrams, 2 for skip-grams over one word.
_PAIR_DISTANCES = (1, 2)
# Features below this value are considered neutral and are dropped before training.
_MIN_FEATURE_VALUE = 0.01
# Per-shard deltas are summed in slices of this many elements.
_SLICE_SIZE = 1 << 15


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters for the classifier.

    Attributes:
        alpha: The per-coordinate learning rate is alpha / (beta + the norm of its gradients).
        beta: See `alpha`.
        l1: L1 regularization strength, which drives weights to zero.
        l2: L2 regularization strength, which shrinks weights.
        epochs: The number of passes over the training data.
        shards: The number of parallel learners. The model depends on this, not on the cluster.
        toxic_weight: The class weight of toxic examples relative to non-toxic ones.
        prior_examples: The neutral pseudo-count that smooths each feature's log-count ratio.
        pair_value: The scale of word-pair features relative to single-word features.
        max_examples: The maximum number of labelled documents to train on, sampled by lowest
            id hash. Scoring always covers every document.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 3
    shards: int = 4
    toxic_weight: float = 3.0
    prior_examples: float = 20.0
    pair_value: float = 0.25
    max_examples: int = 50_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from per-coordinate sums of gradients `z` and squared gradients `n`."""
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding at most `NUM_FEATURES` non-zero weights, regardless of data size."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
    ) -> "ToxicityModel":
        """Train on the texts in `docs` that are labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Other labels and null ids are ignored, conflicting labels resolve to 1, and duplicate rows
        count once. With no training examples, every score is 0.5.
        """
        examples = _sample_training_examples(docs, labels, settings)
        features, values = _compute_feature_values(examples, settings)
        features_broadcast = docs.sparkSession.sparkContext.broadcast(
            (features, values)
        )
        state = np.zeros((2, len(features)), np.float32)
        for _ in range(settings.epochs):
            _run_epoch(examples, features_broadcast, state, settings)
        features_broadcast.destroy()
        weights = settings.weights(*state) * values
        return cls(features[weights != 0], weights[weights != 0])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its full text is toxic.

        Null or empty texts score the same as a text with no informative features. Duplicate rows
        and null ids are preserved, and other columns are ignored.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features, weights = model_broadcast.value
            feature_index = _build_feature_index(features)
            for chunk in iter_text_chunks(batches):
                row_idx, feature_ids = _extract_distinct_features(
                    chunk["text"], feature_index
                )
                margin = np.bincount(row_idx, weights[feature_ids], len(chunk))
                probability = (1 + np.tanh(margin / 2)) / 2
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": probability})

        return select_id_and_text(docs).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as Parquet to a new directory."""
        table = pa.table({"feature": self.features, "weight": self.weights})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow().sort_by("feature")
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())


def _iter_feature_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and feature id of every occurrence, one feature type at a time."""
    words = Words.of(texts, WHITESPACE + PUNCTUATION_BYTES)
    row_idx = sizes_to_row_indices(words.counts)
    hashes = words.hashes()
    yield np.arange(len(texts)), np.full(len(texts), _BIAS_INDEX)
    yield row_idx, (hashes % _WORD_BUCKETS).view(np.int64)
    for distance in _PAIR_DISTANCES:
        pairs = (
            combine([hashes[:-distance], hashes[distance:] + distance]) % _PAIR_BUCKETS
        )
        same_row = row_idx[:-distance] == row_idx[distance:]
        yield row_idx[distance:][same_row], _WORD_BUCKETS + pairs[same_row].view(
            np.int64
        )


def _extract_distinct_features(
    texts: pa.Array, feature_index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, feature) pairs. `feature_index` remaps ids, with -1 meaning drop."""
    pairs = []
    for row_idx, feature_ids in _iter_feature_occurrences(texts):
        feature_ids = (
            feature_ids if feature_index is None else feature_index[feature_ids]
        )
        pairs.append((row_idx << 32 | feature_ids)[feature_ids >= 0])
    sorted_pairs = np.sort(np.concatenate(pairs))
    distinct_pairs = sorted_pairs[run_start_mask(sorted_pairs)]
    return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    feature_index = np.full(NUM_FEATURES, -1, np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings
) -> DataFrame:
    """Sample (`text`, `toxic`) rows into one deterministically shuffled partition per shard."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_size = min(population := matched_labels.count(), settings.max_examples)
    sample = matched_labels.filter(
        exact_sample_filter(matched_labels, xxhash64("doc_id"), sample_size, population)
    )
    examples = select_id_and_text(docs).join(broadcast(sample), "doc_id").distinct()
    shuffle_key = xxhash64("doc_id", "text")
    sharded = examples.repartitionById(
        settings.shards, pmod(shuffle_key, lit(settings.shards)).cast("int")
    )
    return checkpoint(
        sharded.sortWithinPartitions(shuffle_key).select(
            "text", col("toxic").cast("int")
        )
    )


def _compute_feature_values(
    examples: DataFrame, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the informative features and the squares of their smoothed log-count ratios."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((NUM_FEATURES, 2), np.int32)
        for chunk in iter_text_chunks(batches):
            row_idx, feature_ids = _extract_distinct_features(chunk["text"])
            np.add.at(
                counts.ravel(),
                2 * feature_ids + chunk["toxic"].to_numpy()[row_idx],
                np.int32(1),
            )
        seen = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([seen, *counts[seen].T], ["feature", "harmless", "toxic"])

    partial_counts = examples.mapInArrow(
        count_features, "feature bigint, harmless int, toxic int"
    )
    sums = [F.sum(name).alias(name) for name in ("harmless", "toxic")]
    harmless_total, toxic_total = (
        total or 1 for total in partial_counts.agg(*sums).first()
    )
    prior = settings.prior_examples / (harmless_total + toxic_total)
    log_ratio = log(
        (col("toxic") / toxic_total + prior)
        / (col("harmless") / harmless_total + prior)
    )
    is_word = col("feature") < _WORD_BUCKETS
    value = log_ratio * log_ratio * when(is_word, 1).otherwise(settings.pair_value)
    recurring = (
        partial_counts.groupBy("feature").agg(*sums).filter("harmless + toxic > 1")
    )
    informative = recurring.filter(
        (col("feature") != _BIAS_INDEX) & (value >= _MIN_FEATURE_VALUE)
    )
    feature_values = informative.select(
        col("feature").cast("int"), value.cast("float").alias("value")
    )
    features, values = (
        column.to_numpy() for column in feature_values.toArrow().sort_by("feature")
    )
    return np.append(features, np.int32(_BIAS_INDEX)), np.append(values, np.float32(1))


def _run_epoch(
    examples: DataFrame,
    features_broadcast: Broadcast,
    state: np.ndarray,
    settings: FtrlSettings,
) -> None:
    """Train each shard on a copy of `state` (rows `z` and `n`), then add the deltas in place."""
    state_broadcast = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, values = features_broadcast.value
        feature_index, (z, n) = (
            _build_feature_index(features),
            state_broadcast.value.copy(),
        )
        for chunk in iter_text_chunks(batches):
            row_idx, feature_ids = _extract_distinct_features(
                chunk["text"], feature_index
            )
            bounds = row_idx.searchsorted(np.arange(len(chunk) + 1)).tolist()
            for (start, end), label in zip(
                pairwise(bounds), chunk["toxic"].to_pylist()
            ):
                active = feature_ids[start:end]
                z[active], n[active] = _ftrl_update(
                    z[active], n[active], values[active], label, settings
                )
        delta = (np.stack([z, n]) - state_broadcast.value).ravel()
        for offset in range(0, len(delta), _SLICE_SIZE):
            yield pa.record_batch(
                {"first": [offset], "change": [delta[offset:][:_SLICE_SIZE].tobytes()]}
            )

    def sum_deltas(shard_deltas: pa.Table) -> pa.Table:
        # Sum in a fixed order so floating-point rounding, and hence the model, is deterministic.
        sorted_deltas = sorted(shard_deltas["change"].to_pylist())
        total = sum(np.frombuffer(delta, np.float32) for delta in sorted_deltas)
        return pa.table(
            {"first": shard_deltas["first"][:1], "change": [total.tobytes()]}
        )

    schema = "first bigint, change binary"
    deltas = (
        examples.mapInArrow(train_shard, schema)
        .groupBy("first")
        .applyInArrow(sum_deltas, schema)
    )
    for offset, delta in deltas.collect():
        state.ravel()[offset:][:_SLICE_SIZE] += np.frombuffer(delta, np.float32)
    state_broadcast.destroy()


def _ftrl_update(
    z: np.ndarray, n: np.ndarray, values: np.ndarray, label: int, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated `z` and `n` for the active features of one training example."""
    weights = settings.weights(z, n)
    error = (1 + math.tanh(weights @ values / 2)) / 2 - label
    gradient = error * (settings.toxic_weight if label else 1.0) * values
    new_n = n + gradient**2
    return (
        z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / settings.alpha * weights,
        new_n,
    )
