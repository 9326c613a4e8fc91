"""Vocabulary path resolution, batch sizing and word-level caching."""

import os
from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

WORD_SLICE_BYTES = 2**21
"""Bytes of text per batch slice. The distinct words in a slice are looked up together."""

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 24

Result = TypeVar("Result")


def vocabulary_path(name: str) -> str:
    """Return the path of the file ``name`` in the ``TOKENIZER_DIR`` directory."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def memoize_short_words(function: Callable[[str], Result]) -> Callable[[str], Result]:
    """Wrap ``function`` in an LRU cache of about 100 MB. Long words rarely recur, so bypass it."""
    cached = lru_cache(_WORD_CACHE_SIZE)(function)
    return lambda word: (
        cached(word) if len(word) <= _MAX_CACHED_WORD_LENGTH else function(word)
    )
