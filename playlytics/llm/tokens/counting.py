"""Count tokens by running BPE merges with a heap and a linked list, without producing token ids."""

from collections.abc import Callable
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from playlytics.llm import arrays
from playlytics.llm.batches import sanitize_utf8, with_computed
from playlytics.llm.tokens.vocabularies import WORD_SLICE_BYTES, memoize_short_words
from playlytics.llm.words import Words

_SPACE_MARK = "▁"
_PROBE_TEXT = " Two  spaces, Ａ and ﬁ\tin unquestionably tokenisable text \U0001f9ec\n"


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of SentencePiece BPE tokens in each full text.

    BOS and EOS tokens are not counted, and a literal ``<s>`` is treated as ordinary text. Null or
    empty text has zero tokens. Rows are processed independently, so duplicates are preserved. An
    existing ``n_tokens`` is replaced and other columns pass through. The model file is read only
    on the driver.
    """
    counter = documents.sparkSession.sparkContext.broadcast(PieceCounter(model_path))
    return with_computed(
        documents,
        lambda texts: [counter.value.count_texts(texts)],
        [sanitize_utf8()],
        "n_tokens long",
        WORD_SLICE_BYTES,
    )


class PieceCounter:
    """Counts tokens for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        self._ranks = {piece: ranks[score] for piece, score in scores.items()}
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._cuts = _splittable_byte_pairs(list(scores))
        if self.count_segment(" " + _PROBE_TEXT) != len(model.encode(_PROBE_TEXT)):
            raise ValueError(
                f"{model_path} is no BPE model with byte fallback and plain input"
            )

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, splitting where no piece can span so segment counts are reused."""
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ")
        segments = Words.cut(pc.utf8_replace_slice(unescaped, 0, 0, " "), self._cuts)
        distinct, indices = arrays.factorize(segments.items)
        counts = np.fromiter(
            map(self._cached, distinct.to_numpy(False)), np.int64, len(distinct)
        )
        totals = arrays.row_sums(counts[indices], segments.offsets)
        return np.where(pc.binary_length(texts).to_numpy() > 0, totals, 0)

    def count_segment(self, text: str) -> int:
        """Count tokens as initial symbols minus merges, merging by lowest rank, then leftmost.

        A symbol is identified by its start position. Each heap entry holds the span of a pair and
        becomes stale once that span no longer covers exactly two symbols.
        """
        get_rank, size = self._ranks.get, len(text)
        next_pos = list(range(1, size + 3))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(text[start : start + 2])) is not None
        ]
        heapify(heap)
        n_merges, tombstone = 0, size + 1
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            n_merges += 1
            next_pos[start], next_pos[middle], prev_pos[end] = end, tombstone, start
            prev_start = prev_pos[start]
            next_end = next_pos[end]
            if start and (rank := get_rank(text[prev_start:end])) is not None:
                heappush(heap, (rank, prev_start, end))
            if end < size and (rank := get_rank(text[start:next_end])) is not None:
                heappush(heap, (rank, start, next_end))
        return self._initial_symbols(text) - n_merges

    def _initial_symbols(self, text: str) -> int:
        if self._alphabet.issuperset(text):
            return len(text)
        return sum(1 if char in self._alphabet else len(char.encode()) for char in text)

    @cached_property
    def _cached(self) -> Callable[[str], int]:
        return memoize_short_words(self.count_segment)


def _splittable_byte_pairs(pieces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that never occur inside a piece or a UTF-8 character."""
    data, offsets = arrays.string_bytes(pa.array(pieces))
    pair_starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - 1)
    mask = np.ones((256, 256), bool)
    mask[data[pair_starts], data[pair_starts + 1]] = False
    mask[:, 0x80:0xC0] = False
    return mask
