"""A byte-level CNN with multiple kernel sizes, max pooling and a softmax output."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playlytics.llm.classify.training import Weights, softmax

_EMBEDDING_DIM = 8
_LABEL_SMOOTHING = 0.02


class ByteConvolution:
    """Classifies byte windows, given as a matrix with one window per row.

    All filters are stored at the largest kernel size, with the narrower ones masked, so that a
    single matrix multiplication applies them all.
    """

    def __init__(
        self,
        classes: int,
        kernel_sizes: Sequence[int],
        filters: int,
        rng: np.random.Generator,
    ):
        self.reach = max(kernel_sizes)
        kernel_positions = np.repeat(np.arange(self.reach), _EMBEDDING_DIM)
        self._mask = kernel_positions[:, None] < np.repeat(kernel_sizes, filters)
        weights = {
            "embedding": rng.normal(0, 0.5, (256, _EMBEDDING_DIM)),
            "filters": rng.normal(0, 0.2, self._mask.shape) * self._mask,
            "filter_bias": np.zeros(len(kernel_sizes) * filters),
            "output": rng.normal(0, 0.1, (len(kernel_sizes) * filters, classes)),
            "output_bias": np.zeros(classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class logits per window."""
        _, _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Return mean cross-entropy gradients, backpropagated only through each filter's argmax."""
        weights = self.weights
        rows = np.arange(len(windows))
        ngrams, patches, feature_maps = self._convolve(windows)
        features, logits = self._classify(feature_maps.max(axis=0))
        d_logits = softmax(logits) - _LABEL_SMOOTHING / logits.shape[1]
        d_logits[rows, labels] -= 1 - _LABEL_SMOOTHING
        d_logits /= len(windows)
        d_pooled = d_logits @ weights["output"].T * (features > 0)
        max_indices = feature_maps.argmax(axis=0), rows[:, None]
        d_embedding = np.zeros_like(weights["embedding"])
        d_patches = d_pooled[:, :, None] * weights["filters"].T
        np.add.at(
            d_embedding,
            ngrams[max_indices].ravel(),
            d_patches.reshape(-1, _EMBEDDING_DIM),
        )
        return {
            "embedding": d_embedding,
            "filters": np.einsum("wfp,wf->pf", patches[max_indices], d_pooled)
            * self._mask,
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and feature maps, indexed by (position, window)."""
        ngrams = sliding_window_view(windows.T, self.reach, axis=0)
        patches = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(*ngrams.shape[:2], -1)
        )
        feature_maps = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        return ngrams, patches, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, features @ self.weights["output"] + self.weights["output_bias"]
