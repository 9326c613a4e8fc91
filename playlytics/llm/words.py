"""Tokenized text batches, stored in flat arrays to avoid per-word Python overhead."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Spark regular expression that matches one word."""

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

WORD_START_MASK = np.outer(_IS_SPACE, ~_IS_SPACE)
"""Byte-pair mask that splits at word starts, so each word keeps its trailing whitespace."""


@dataclass(frozen=True)
class Words:
    """A tokenized batch in which text ``i`` consists of ``items[offsets[i] : offsets[i + 1]]``."""

    items: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split on ASCII whitespace. A null or blank text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            word_lists.flatten().cast(pa.string()), arrays.lengths_to_offsets(counts)
        )

    @classmethod
    def cut(cls, texts: pa.Array, split_mask: np.ndarray) -> Self:
        """Split between bytes ``a`` and ``b`` if ``split_mask[a, b]`` is set, keeping all bytes."""
        data, offsets = arrays.string_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask.ravel().take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            arrays.strings_from_bytes(data, boundaries),
            np.searchsorted(boundaries, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of each n-gram of ``size`` words within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return arrays.concat_ranges(self.offsets[:-1], counts), arrays.owners(counts)

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words of each span, given by its start and length, with single spaces."""
        words = self.items.take(arrays.concat_ranges(starts, lengths))
        return pc.binary_join(
            arrays.lists_from_offsets(words, arrays.lengths_to_offsets(lengths)), " "
        )


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` words starting at each word, truncated at the array's end."""
    hashes = word_hashes.copy()
    for offset in range(1, size):
        hashes *= arrays.GOLDEN_GAMMA
        hashes[:-offset] += word_hashes[offset:]
    return arrays.mix64(hashes)
