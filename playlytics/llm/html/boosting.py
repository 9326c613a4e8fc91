"""Histogram-based gradient-boosted decision trees with log loss and level-wise growth."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from playlytics.llm.classify.training import sigmoid

_BINS = 32
_LEARNING_RATE = 0.3
_L2_PENALTY = 2.0
_ROWS_PER_TREE = 12_000


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree. The root is node 1; node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, columns: np.ndarray) -> np.ndarray:
        num_samples = columns.shape[1]
        nodes = np.ones(num_samples, np.int64)
        sample_idx = np.arange(num_samples)
        for _ in range(len(self.leaves).bit_length() - 1):
            values = columns.take(
                (self.features * num_samples).take(nodes) + sample_idx
            )
            nodes += nodes + (values > self.thresholds.take(nodes))
        return self.leaves.take(nodes - len(self.leaves))


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier for inputs of shape ``(num_features, num_samples)``."""

    trees: list[_Tree]

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        labels: np.ndarray,
        num_trees: int,
        depth: int,
        seed: int,
    ) -> Self:
        """Fit the ensemble. Each tree takes a Newton step on a random subsample."""
        rng = np.random.default_rng(seed)
        model = cls([])
        logits = np.zeros(len(labels))
        edges = np.quantile(
            columns, np.arange(_BINS - 1) / (_BINS - 1), axis=1, method="lower"
        ).T
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, columns)], np.uint8
        )
        for _ in range(num_trees):
            subsample = rng.permutation(len(labels))[:_ROWS_PER_TREE]
            probs = sigmoid(logits[subsample])
            grad = probs - labels[subsample]
            hess = probs * (1 - probs)
            model.trees.append(
                _grow_tree(bins.take(subsample, axis=1), edges, grad, hess, depth)
            )
            logits += model.trees[-1].predict(columns)
        return model

    def logits(self, columns: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        return sum(tree.predict(columns) for tree in self.trees)


def _grow_tree(
    bins: np.ndarray, edges: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int
) -> _Tree:
    features = np.zeros(2**depth, np.int64)
    thresholds = np.zeros(2**depth, np.float32)
    nodes, sample_idx = np.zeros(len(grad), np.int64), np.arange(len(grad))
    for width in (2**level for level in range(depth)):
        histogram_idx = nodes * _BINS + bins
        grad_sum, hess_sum = (
            np.array(
                [np.bincount(row, weights, width * _BINS) for row in histogram_idx]
            )
            .reshape(-1, width, _BINS)
            .cumsum(axis=2)
            for weights in (grad, hess)
        )
        gains = _structure_score(grad_sum, hess_sum)
        gains += _structure_score(
            grad_sum[..., -1:] - grad_sum, hess_sum[..., -1:] - hess_sum
        )
        best_split = gains[..., :-1].swapaxes(0, 1).reshape(width, -1).argmax(axis=1)
        feature, split_bin = np.divmod(best_split, _BINS - 1)
        features[width : 2 * width] = feature
        thresholds[width : 2 * width] = edges[feature, split_bin]
        nodes = 2 * nodes + (bins[feature[nodes], sample_idx] > split_bin[nodes])
    grad_sum, hess_sum = (
        np.bincount(nodes, weights, 2**depth) for weights in (grad, hess)
    )
    return _Tree(
        features, thresholds, -_LEARNING_RATE * grad_sum / (hess_sum + _L2_PENALTY)
    )


def _structure_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
    return grad_sum**2 / (hess_sum + _L2_PENALTY)
