"""Word shingle sets for a batch of texts: hashes for sketching, strings for exact verification."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.llm import arrays
from playlytics.llm.words import Words, window_hashes

_SHINGLES_PER_PRODUCT = 4096


class Shingles:
    """ASCII-lowercased n-grams of ``size`` words. A shorter text forms a single shingle."""

    def __init__(self, texts: pa.Array, size: int):
        self._words = Words.of(pc.ascii_lower(texts))
        self._size = size
        word_counts = self._words.counts
        self._counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        self._starts = arrays.concat_ranges(self._words.offsets[:-1], self._counts)
        self._lengths = np.repeat(np.minimum(word_counts, size), self._counts)

    def hashed_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles and the count per text."""
        hashes = window_hashes(arrays.hash_strings(self._words.items), self._size)[
            self._starts
        ]
        short_idx = np.flatnonzero(self._lengths < self._size)
        short_shingles = self._words.joined(
            self._starts[short_idx], self._lengths[short_idx]
        )
        hashes[short_idx] = arrays.hash_strings(short_shingles)
        for start, end in pairwise(arrays.lengths_to_offsets(self._counts).tolist()):
            hashes[start:end].sort()
        text_ids = arrays.owners(self._counts)
        distinct = arrays.run_starts(text_ids, hashes)
        return hashes[distinct], np.bincount(
            text_ids[distinct], minlength=len(self._counts)
        )

    def similar_pairs(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index pairs whose exact Jaccard similarity is at least ``threshold``."""
        num_texts = len(self._counts)
        _, shingle_ids = arrays.factorize(
            self._words.joined(self._starts, self._lengths)
        )
        entries = np.sort(shingle_ids * num_texts + arrays.owners(self._counts))
        shingle_ids, text_ids = np.divmod(
            entries[arrays.run_starts(entries)], num_texts
        )
        sizes = np.bincount(text_ids, minlength=num_texts)
        is_shared = np.bincount(shingle_ids) > 1
        shared = is_shared[shingle_ids]
        columns = (is_shared.cumsum() - 1)[shingle_ids[shared]]
        text_ids = text_ids[shared]

        overlap = np.zeros((num_texts, num_texts), np.int64)
        chunk_bounds = [
            *arrays.run_starts(columns // _SHINGLES_PER_PRODUCT),
            len(columns),
        ]
        for start, end in pairwise(chunk_bounds):
            chunk_columns = columns[start:end] - columns[start]
            incidence = np.zeros((num_texts, chunk_columns[-1] + 1), np.float32)
            incidence[text_ids[start:end], chunk_columns] = 1
            overlap += (incidence @ incidence.T).astype(np.int32)
        union = sizes[:, None] + sizes - overlap
        similar = (overlap > 0) & (
            overlap * threshold.denominator >= union * threshold.numerator
        )
        return np.nonzero(np.triu(similar, 1))
