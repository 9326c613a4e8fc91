"""Find similar unit vectors by counting collisions of their one-dimensional projections.

See Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Projected onto a Gaussian
direction, two vectors at distance ``d`` differ by a normal variate with standard deviation ``d``.
Close pairs therefore fall within each other's window on many more projections than distant ones.
The binomial distribution gives the collision count that achieves a target recall at the threshold.

A window is the difference of two prefixes of the sorted projection. Prefixes are stored as bitsets,
so each machine word processes 64 pairs at once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, zip_longest

import numpy as np

_WINDOW_DEVIATIONS = 1.7
_PAIRS_PER_STEP = 2**13
_STRIP_VECTORS = 256
_MAX_BITS = 62
_ONE_HOT_BITSETS = np.packbits(np.eye(_STRIP_VECTORS, dtype=bool), axis=1).view(
    np.uint64
)
_NO_BITS = np.uint64(0)


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search for pairs with a cosine similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and closer pairs with
    higher probability. The false-negative budget is split evenly between cell assignment and
    collision counting.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that stays within the false-negative budget."""
        n = self.projections
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_rate <= (1 - self.recall) / 2 for miss_rate in accumulate(binomial_pmf)
        )

    @property
    def min_bits(self) -> int:
        """The fewest hyperplanes for which the cell count exceeds the replication factor."""
        viable_bits = (
            bits for bits in range(1, _MAX_BITS) if self.tables(bits) < 2**bits
        )
        return next(viable_bits, _MAX_BITS)

    def tables(self, bits: int) -> int:
        """Return how many hash tables of ``bits`` hyperplanes are needed for the target recall."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-collision_prob))
            if bits
            else 1
        )

    def cells(self, unit_vectors: np.ndarray, bits: int) -> np.ndarray:
        """Hash each vector to one cell per independent table using ``bits`` random hyperplanes."""
        num_tables = self.tables(bits)
        planes = np.random.default_rng([self.seed, 1]).normal(
            size=(unit_vectors.shape[1], num_tables * bits)
        )
        return (unit_vectors @ planes > 0).reshape(
            len(unit_vectors), num_tables, bits
        ) @ 2 ** np.arange(bits)

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query-target pairs that collide on at least ``min_collisions`` projections.

        Pairs are yielded as row indices, for one chunk of targets at a time. Without ``targets``,
        the queries are self-joined, with the lower index first.
        """
        shape = (self.projections, queries.shape[1])
        directions = np.random.default_rng([self.seed, 0]).normal(size=shape)
        query_proj = directions @ queries.T
        target_proj = query_proj if targets is None else directions @ targets.T
        windows = _Windows(
            query_proj,
            target_proj,
            _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold),
        )
        miss_cutoff = self.projections - self.min_collisions + 1
        for start in range(0, target_proj.shape[1], _STRIP_VECTORS):
            end = min(start + _STRIP_VECTORS, target_proj.shape[1])
            misses = windows.misses(
                slice(end if targets is None else None), slice(start, end)
            )
            candidate_bits = ~_bits_set_at_least(misses, miss_cutoff)
            query_indices = np.flatnonzero(candidate_bits.any(axis=1))
            is_candidate = np.unpackbits(
                candidate_bits[query_indices].view(np.uint8), axis=1, count=end - start
            )
            if targets is None:
                is_candidate &= query_indices[:, None] < np.arange(start, end)
            rows, columns = np.nonzero(is_candidate)
            yield query_indices[rows], start + columns

    def verify(
        self, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's double-precision cosine similarity meets the threshold."""
        cosines = np.empty(len(left))
        for start in range(0, len(left), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            cosines[chunk] = np.einsum(
                "ij,ij->i", unit_vectors[left[chunk]], unit_vectors[right[chunk]]
            )
        return cosines >= self.threshold


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length without overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class _Windows:
    """Each query's window on each projection, stored as a rank range over the sorted targets."""

    def __init__(self, query_proj: np.ndarray, target_proj: np.ndarray, radius: float):
        order = np.argsort(target_proj, axis=1)
        self._ranks = np.argsort(order, axis=1)
        sorted_proj = np.take_along_axis(target_proj, order, axis=1)
        self._ends = [
            projection.searchsorted([centre - radius, centre + radius])
            for projection, centre in zip(sorted_proj, query_proj)
        ]

    def misses(self, queries: slice, targets: slice) -> Iterator[np.ndarray]:
        """Yield, per projection, each query's bitset of the ``targets`` outside its window."""
        ranks = self._ranks[:, targets]
        one_hot = np.pad(
            _ONE_HOT_BITSETS[np.argsort(ranks, axis=1)], [(0, 0), (1, 0), (0, 0)]
        )
        prefixes = np.bitwise_or.accumulate(one_hot, axis=1)
        gaps = np.diff(np.sort(ranks, axis=1), prepend=-1, append=self._ranks.shape[1])
        for prefix, gap, (low, high) in zip(prefixes, gaps, self._ends):
            below_rank = prefix.repeat(gap, axis=0)
            yield below_rank.take(low[queries], axis=0) | ~below_rank.take(
                high[queries], axis=0
            )


def _bits_set_at_least(bitsets: Iterator[np.ndarray], min_count: int) -> np.ndarray:
    """Return the bits that are set at least ``min_count`` times across fewer than 256 bitsets.

    An eight-bit counter initialised to ``256 - min_count`` overflows for exactly those bits.
    """
    for bit in range(8):
        bitsets = _carry_save_add(
            bitsets, ~_NO_BITS if (256 - min_count) >> bit & 1 else _NO_BITS
        )
    return next(bitsets)


def _carry_save_add(
    bitsets: Iterator[np.ndarray], sum_bits: np.ndarray
) -> Iterator[np.ndarray]:
    """Add bitsets two at a time to one bit position of the counters, yielding the carries."""
    for first, second in zip_longest(bitsets, bitsets, fillvalue=_NO_BITS):
        partial_sum = first ^ second
        yield (first & second) | (partial_sum & sum_bits)
        sum_bits = sum_bits ^ partial_sum
