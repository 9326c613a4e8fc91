"""Exact word, symbol and repetition counts used by the base quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.llm import arrays
from playlytics.llm.words import Words

BASE_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def base_counts(
    texts: pa.Array, words: Words, word_ids: np.ndarray
) -> list[np.ndarray]:
    """Compute the ``BASE_COUNTS`` columns. ``word_ids`` are zero-based; equal words share an id."""
    data, offsets = arrays.string_bytes(texts)
    return [
        words.counts,
        arrays.row_sums(pc.utf8_length(words.items).to_numpy(), words.offsets),
        np.diff(np.flatnonzero(_IS_SYMBOL.take(data)).searchsorted(offsets)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words, word_ids),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    text_ids = arrays.owners(pc.list_value_length(split).to_numpy())
    has_word = pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines)).to_numpy(
        False
    )
    keys = np.sort((arrays.factorize(lines)[1] * len(texts) + text_ids)[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] % len(texts), minlength=len(texts)
    )


def _count_repeated_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Count the words covered by a trigram that occurs more than once in the same text."""
    starts, text_ids = words.windows(3)
    n_distinct = word_ids.max(initial=0) + 1
    unigrams = text_ids * n_distinct + word_ids[starts]
    _, bigrams = arrays.factorize(unigrams * n_distinct + word_ids[starts + 1])
    is_repeated_bigram = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated_bigram]
    _, trigrams = arrays.factorize(
        bigrams[is_repeated_bigram] * n_distinct + word_ids[starts + 2]
    )
    repeated = starts[np.bincount(trigrams)[trigrams] > 1]
    return arrays.row_sums(
        arrays.coverage_mask(repeated, repeated + 3, len(word_ids)), words.offsets
    )
