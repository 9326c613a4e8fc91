"""SetSketch: a set sketch that is mergeable like HyperLogLog and estimates similarity like MinHash.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each register stores
the minimum of one exponential variate per element, quantized to a power of ``BASE``. The sketch of
a union is the element-wise maximum of the sketches, and the probability that two sketches match in
a register is at least the Jaccard similarity of their sets.
"""

import numpy as np

from playlytics.llm import arrays

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_DEVIATIONS = 5.0


def build_sketches(elements: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Build a sketch of ``size`` registers for each set.

    ``elements`` holds the concatenated 64-bit elements of all sets, and ``counts`` the cardinality
    of each set. Each element generates ascending points with exponential spacings and assigns them
    to random registers. It stops once its latest point reaches the largest register minimum of its
    set, since later points cannot lower any minimum.
    """
    minima = np.full((len(counts), size), np.inf)
    set_ids = arrays.owners(counts)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        steps = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )
        bits = arrays.mix64(elements + steps[:, None] * arrays.GOLDEN_GAMMA).view(
            np.uint32
        )
        spacings = np.log((bits[:, ::2] + 0.5) * 2.0**-32) * (-1 / (RATE * size))
        points = last_points + spacings.cumsum(axis=0)
        registers = set_ids * size + (bits[:, 1::2].astype(np.int64) * size >> 32)
        np.minimum.at(minima.ravel(), registers.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        num_draws += len(steps)
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for row-wise sketch pairs with known set sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(left > right, axis=1)
        self._below = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._above - self._below
        self._left_share = left_sizes / (left_sizes + right_sizes)

    def best_similarity(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate (closed form for a base near 1)."""
        left = self._left_share
        right = 1 - self._left_share
        first = left**2 * (self._equal + self._below)
        second = right**2 * (self._equal + self._above)
        root = np.sqrt(
            (first - second) ** 2 + 4 * self._above * self._below * (left * right) ** 2
        )
        num_registers = self._equal + self._above + self._below
        return (first + second - root) / (2 * num_registers * left * right)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the register comparison counts."""
        left = self._left_share
        right = 1 - self._left_share
        only_left = left - right * similarity
        only_right = right - left * similarity
        above, below = -np.log1p(
            np.array([only_left, only_right]) * (1 / BASE - 1)
        ) / np.log(BASE)
        log_probs = np.log(np.maximum([above, below, 1 - above - below], 1e-12))
        return (
            self._above * log_probs[0]
            + self._below * log_probs[1]
            + self._equal * log_probs[2]
        )

    def allows(self, threshold: float) -> np.ndarray:
        """Flag pairs that may reach ``threshold``, using a 5-sigma likelihood-ratio test."""
        min_share = np.minimum(self._left_share, 1 - self._left_share)
        estimate = self.best_similarity()
        test_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
        )
        passes_size_filter = min_share >= threshold * (1 - min_share) - 1e-12
        return passes_size_filter & (
            (estimate >= threshold) | (test_statistic <= _DEVIATIONS**2)
        )
