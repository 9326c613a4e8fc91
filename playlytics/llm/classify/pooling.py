"""Pooling of window-level scores into a single score per text."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from playlytics.llm.classify.training import sigmoid

_MAX_LOGIT_REDUCTION = 2.0
_RIDGE = 0.1
_NEWTON_STEPS = 20


@dataclass(frozen=True)
class WindowPooling:
    """Logistic regression on a text's max logit, mean logit and mean probability, plus a bias.

    Weak signals across many windows can flag a text, while a single ambiguous word need not. No
    feature scales with text length, and benign windows lower the result by at most a fixed amount
    from the max logit, so padding cannot mask a clearly positive passage.
    """

    weights: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls, logits: np.ndarray, window_offsets: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Fit on the window logits of labelled texts using Newton's method with a ridge penalty."""
        features = _pooling_features(logits, window_offsets)
        weights = np.zeros(len(features))
        ridge = _RIDGE * np.eye(len(features))
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(weights @ features)
            hessian = (features * probs * (1 - probs)) @ features.T + ridge
            weights -= np.linalg.solve(
                hessian, features @ (probs - labels) + ridge @ weights
            )
        return cls(tuple(weights))

    def text_logits(self, logits: np.ndarray, window_offsets: np.ndarray) -> np.ndarray:
        """Return one logit per text. ``window_offsets`` holds each text's first window index."""
        features = _pooling_features(logits, window_offsets)
        return np.maximum(
            np.array(self.weights) @ features, features[0] - _MAX_LOGIT_REDUCTION
        )


def _pooling_features(logits: np.ndarray, window_offsets: np.ndarray) -> np.ndarray:
    logits, counts = logits.astype(np.float64), np.diff(
        window_offsets, append=len(logits)
    )
    means = np.add.reduceat([logits, sigmoid(logits)], window_offsets, axis=1) / counts
    return np.array(
        [np.maximum.reduceat(logits, window_offsets), *means, np.ones(len(counts))]
    )
