"""Gradient-boosted trees for binary classification, small enough to serialize with every task.

The trees are oblivious: all nodes at a level share the same split. Prediction therefore takes only
a few vectorized comparisons, which is fast enough to score every node of every page.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS = 32
_LEARNING_RATE = 0.3
_LEAF_PENALTY = 3.0
_ROWS_PER_TREE = 5000


class Tree(NamedTuple):
    """An oblivious tree with one (feature, threshold) split per level and one value per leaf."""

    questions: list[tuple[int, float]]
    values: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """A trained model. Feature matrices have a row per feature and a column per example."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 120,
        depth: int = 6,
    ) -> BoostedTrees:
        """Minimise the logistic loss with Newton boosting. `depth` must be at most 8.

        Each tree's splits are chosen on examples sampled in proportion to their absolute residuals,
        with inverse probability weights to correct the bias. Leaf values use all examples.
        """
        thresholds = [_thresholds(row) for row in features]
        bins = np.array(list(map(np.searchsorted, thresholds, features)), np.uint8)
        rng = np.random.default_rng(0)
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            predicted = 0.5 + 0.5 * np.tanh(margins / 2)
            residuals = labels - predicted
            hessians = predicted * (1 - predicted)
            importance = np.abs(residuals) + 1e-6
            sample_probs = np.minimum(1, _ROWS_PER_TREE * importance / importance.sum())
            sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            gradient_stats = (
                np.array([residuals[sample_idx], hessians[sample_idx]])
                / sample_probs[sample_idx]
            )
            bin_splits = _find_best_splits(bins[:, sample_idx], gradient_stats, depth)
            splits = [
                (feature, thresholds[feature][split_bin])
                for feature, split_bin in bin_splits
            ]

            leaves = _compute_leaf_indices(splits, features)
            residual_sum = np.bincount(leaves, residuals, 1 << depth)
            hessian_sum = np.bincount(leaves, hessians, 1 << depth)
            trees.append(
                Tree(
                    splits,
                    _LEARNING_RATE * residual_sum / (hessian_sum + _LEAF_PENALTY),
                )
            )
            margins += trees[-1].values[leaves]
        return cls(trees)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each example."""
        return sum(
            tree.values[_compute_leaf_indices(tree.questions, features)]
            for tree in self.trees
        )


def _thresholds(values: np.ndarray) -> np.ndarray:
    return np.sort(values)[np.arange(_BINS - 1) * len(values) // (_BINS - 1)]


def _compute_leaf_indices(
    splits: list[tuple[int, float]], features: np.ndarray
) -> np.ndarray:
    leaves = np.zeros(features.shape[1], np.uint8)
    for feature, threshold in splits:
        leaves += leaves + (features[feature] > threshold)
    return leaves


def _find_best_splits(
    bins: np.ndarray, gradient_stats: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Return each level's (feature, bin) split with the highest total gain across all leaves."""
    n_features = len(bins)
    bin_offsets = bins + np.arange(n_features)[:, None] * _BINS
    gradient_stats = np.tile(gradient_stats, n_features)
    leaves = np.zeros(bins.shape[1], np.int64)
    splits = []
    for level in range(depth):
        shape = (1 << level, n_features, _BINS)
        flat_indices = (bin_offsets + leaves * n_features * _BINS).ravel()
        histograms = [
            np.bincount(flat_indices, values, np.prod(shape)).reshape(shape)
            for values in gradient_stats
        ]
        left = np.cumsum(histograms, axis=-1)
        gains = sum(
            (residual_sum**2 / (hessian_sum + _LEAF_PENALTY)).sum(axis=0)
            for residual_sum, hessian_sum in (left, left[..., -1:] - left)
        )[:, :-1]
        feature, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
        splits.append((feature, split_bin))
        leaves += leaves + (bins[feature] > split_bin)
    return splits
