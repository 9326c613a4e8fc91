"""Fertility metrics for public vocabularies: characters per token, byte fallback and entropy."""

import base64
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor

from playlytics.llm import arrays
from playlytics.llm.tokens.vocabularies import memoize_short_words

# The pre-tokenisation pattern used to train the public byte-level rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_WORD_LENGTH = 256
_ENTROPY_SPAN_TOKENS = 128


class Vocabulary:
    """A SentencePiece ``.model`` or a ``.tiktoken`` rank file, held in memory for broadcasting."""

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._load = _load_ranks if path.endswith(".tiktoken") else _load_pieces

    def measure(
        self, distinct: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return three rows of per-text values: token count, byte fallback count, summed entropy.

        The texts' words are ``distinct[word_ids]``, split at ``offsets``. Each word is tokenised
        with a leading space, so whitespace layout does not affect the result. Words longer than
        256 characters are tokenised in chunks of that length.
        """
        encode_packed, is_fallback = self._tokenizer
        packed = pa.array(list(map(encode_packed, distinct)), pa.binary())
        data, bounds = arrays.string_bytes(packed.take(word_ids))
        ids = data.view(np.int32)
        bounds = bounds[offsets] // 4
        fallbacks = np.diff(np.flatnonzero(is_fallback.take(ids)).searchsorted(bounds))
        return np.array(
            [np.diff(bounds), fallbacks, _summed_entropy(ids, np.diff(bounds))]
        )

    @cached_property
    def _tokenizer(self) -> tuple[Callable[[str], bytes], np.ndarray]:
        """A function that encodes a word to packed ids, and a mask of the byte fallback ids."""
        encode, is_fallback = self._load(self._content)

        def encode_packed(word: str) -> bytes:
            if len(word) <= _MAX_WORD_LENGTH:
                return array("i", encode(word)).tobytes()
            starts = range(0, len(word), _MAX_WORD_LENGTH)
            return b"".join(
                encode_packed(word[pos : pos + _MAX_WORD_LENGTH]) for pos in starts
            )

        return memoize_short_words(encode_packed), np.array(is_fallback)


def _load_pieces(content: bytes) -> tuple[Callable[[str], list[int]], list[bool]]:
    model = SentencePieceProcessor(model_proto=content)
    return model.encode, [
        model.is_byte(n) or model.is_unknown(n) for n in range(len(model))
    ]


def _load_ranks(content: bytes) -> tuple[Callable[[str], list[int]], list[bool]]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = [False] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return lambda word: model.encode_ordinary(f" {word}"), is_fallback


def _summed_entropy(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's normalised token entropy multiplied by its token count.

    Normalised entropy is 1 if all tokens differ and 0 if all are equal. It is computed within
    equal-sized spans of each text, so that long and short texts are comparable.
    """
    n_spans = np.maximum(np.rint(counts / _ENTROPY_SPAN_TOKENS).astype(np.int64), 1)
    text_ids = arrays.owners(n_spans)
    span_sizes = (counts[text_ids] + arrays.concat_ranges(0, n_spans)) // n_spans[
        text_ids
    ]
    keys = np.sort(arrays.owners(span_sizes) << 32 | ids)
    run_starts = arrays.run_starts(keys)
    freqs = np.diff(run_starts, append=len(keys))
    redundancy = np.bincount(
        keys[run_starts] >> 32, freqs * np.log2(freqs), len(span_sizes)
    )
    return np.bincount(
        text_ids, span_sizes - redundancy / np.log2(np.maximum(span_sizes, 2))
    )
