"""Logistic regression over hashed word and character n-grams, with calibrated probabilities."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, when, xxhash64

from tableferry.llm.columns import prepare_executors

_FOLDS = 3
_EPOCHS = 2
_LEARNING_RATE = 4.0
_CALIBRATION_STEPS = 1000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word unigrams, bigrams and character n-grams (`char_lengths`) to 2^`bits` buckets."""

    bits: int = 18
    char_lengths: tuple[int, ...] = (1, 3)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the full text's sparse feature vector as distinct bucket indices and values.

        Word and character features each use half of the buckets. Each value is the square root of
        the bucket's relative frequency in its half, so the L2 norm is independent of text length.
        """
        word_hashes = np.fromiter(map(xxhash.xxh32_intdigest, text.split()), np.uint32)
        # Hash bigrams as differences so that all consecutive duplicate words share one bucket.
        word_buckets, word_values = self._count(
            [word_hashes, word_hashes[1:] - word_hashes[:-1]]
        )

        code_points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
        ngrams = [code_points]
        for offset in range(1, max(self.char_lengths)):
            ngrams.append(ngrams[-1][:-1] * _HASH_MULTIPLIER + code_points[offset:])
        char_buckets, char_values = self._count(
            [ngrams[n - 1] for n in self.char_lengths]
        )
        buckets = np.concatenate(
            [word_buckets, char_buckets + (1 << self.bits - 1)], dtype=np.intp
        )
        return buckets, np.concatenate([word_values, char_values])

    def _count(self, hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(hashes) * _HASH_MULTIPLIER >> 33 - self.bits
        buckets, counts = np.unique(keys, return_counts=True)
        return buckets, np.sqrt(counts / max(len(keys), 1))


@dataclass(frozen=True)
class LinearScorer:
    """A trained linear model. Its size depends on the bucket count, not on the training data."""

    features: HashedNgrams
    weights: np.ndarray
    bias: float

    def probability(self, text: bytes) -> float:
        """Return the predicted probability that the UTF-8 `text` has label 1."""
        buckets, values = self.features(text)
        return _sigmoid(self.weights[buckets] @ values + self.bias)


def train_scorer(
    train_df: DataFrame, features: HashedNgrams = HashedNgrams()
) -> LinearScorer:
    """Fit and calibrate a scorer on a bounded sample of UTF-8 `text` with a `label` from 0 to 1.

    Uses 3-fold cross-validation: each task runs stochastic gradient descent over two folds in a
    deterministic order, then scores the held-out fold. The models are averaged and calibrated on
    the out-of-fold scores. If the input is empty, the scorer always predicts 0.5.
    """
    prepare_executors(train_df.sparkSession)
    is_holdout = pmod(xxhash64(lit("fold"), "text"), lit(_FOLDS)) == col("fold")
    epochs = when(is_holdout, lit([_EPOCHS])).otherwise(lit(list(range(_EPOCHS))))
    fold_results = (
        train_df.select(
            "text", "label", explode(lit(list(range(_FOLDS)))).alias("fold")
        )
        .repartitionById(_FOLDS, "fold")
        .withColumn("epoch", explode(epochs))
        .sortWithinPartitions("fold", "epoch", xxhash64("epoch", "text"), "label")
        .mapInArrow(
            partial(_fit_folds, features),
            "weights array<double>, bias double, margins array<double>, labels array<double>",
        )
        .toArrow()
    )
    if not len(fold_results):
        return LinearScorer(features, np.zeros(1 << features.bits, np.float32), 0.0)
    weights, biases, margins, labels = (
        column.to_numpy() for column in fold_results.columns
    )
    slope, intercept = calibrate(np.hstack(margins), np.hstack(labels))
    return LinearScorer(
        features,
        (slope * weights.mean()).astype(np.float32),
        slope * biases.mean() + intercept,
    )


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds (Platt scaling, 1999).

    Labels are smoothed using the class counts, so the fit stays finite even when the classes are
    perfectly separable. Each step maximises a lower bound of the likelihood and cannot overshoot.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        abs_logits = np.maximum(np.abs(inputs @ coefs), 1e-6)
        curvature = inputs.T * (np.tanh(abs_logits / 2) / (2 * abs_logits)) @ inputs
        coefs, prev_coefs = (
            np.linalg.pinv(curvature) @ (inputs.T @ (targets - 0.5)),
            coefs,
        )
        if np.allclose(coefs, prev_coefs):
            break
    return float(coefs[0]), float(coefs[1])


def _fit_folds(
    features: HashedNgrams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, fold_rows in groupby(rows, itemgetter("fold")):
        weights = np.zeros(1 << features.bits)
        bias = 0.0
        margins = []
        labels = []
        for row in fold_rows:
            buckets, values = features(row["text"])
            margin = weights[buckets] @ values + bias
            if row["epoch"] == _EPOCHS:
                margins.append(margin)
                labels.append(row["label"])
            else:
                step = _LEARNING_RATE * (row["label"] - _sigmoid(margin))
                weights[buckets] += step * values
                # The bias is updated on every example, so a much lower learning rate suffices.
                bias += step / 100
        double_list_type = pa.list_(pa.float64())
        yield pa.record_batch(
            {
                "weights": pa.array([weights], double_list_type),
                "bias": [bias],
                "margins": pa.array([margins], double_list_type),
                "labels": pa.array([labels], double_list_type),
            }
        )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
