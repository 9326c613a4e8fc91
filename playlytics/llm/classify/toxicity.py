"""Toxicity scoring using a recurrent network over overlapping text windows.

Each word is represented by its embedding concatenated with the sum of its character n-gram
embeddings, so unseen inflections and compounds are recognised. Labels are document-level, so
training alternates between selecting each text's highest-scoring window and fitting on those
windows, with feature dropout to prevent overfitting. A final pooling layer combines the top
window's score with the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from playlytics.llm import arrays
from playlytics.llm.batches import iter_slices, sanitize_utf8, with_computed
from playlytics.llm.classify.pooling import WindowPooling
from playlytics.llm.classify.recurrent import AttentiveGru
from playlytics.llm.classify.training import (
    Adam,
    SampleLimits,
    Weights,
    fit_on_sample,
    labelled_sample,
    sigmoid,
)
from playlytics.llm.words import Words

_WINDOW_WORDS = 40
_STRIDE_WORDS = 32
_NGRAM_BYTES = (4, 6)
_FEATURE_KINDS = ("word", "grams")
_EMBEDDING_DIM = 6
_HIDDEN_DIM = 8
_WINDOWS_PER_PASS = 512
_WINDOWS_PER_UPDATE = 96
_UPDATES_PER_SEARCH = 80
_FEATURE_DROPOUT = 0.3
_MAX_FEATURES = 8192
_MIN_G_STATISTIC = 19.5
_MIN_RATE_RATIO = 4
_WORDS_PER_CHUNK = 2**14
_SLICE_BYTES = 2**21
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


class _TokenizedTexts:
    """A batch of texts encoded as windows of word IDs. ``padding`` is the padding token ID."""

    def __init__(self, texts: pa.Array):
        chunks = [
            _plain_words(texts[row_slice])
            for row_slice in [slice(0), *iter_slices(texts)]
        ]
        encoded = pa.chunked_array(
            [words.items for words in chunks]
        ).dictionary_encode()
        encoded = encoded.combine_chunks()
        self._distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.lengths = np.concatenate([words.counts for words in chunks])
        self.padding, offsets = len(self._distinct), arrays.lengths_to_offsets(
            self.lengths
        )

        counts = -(-np.maximum(self.lengths - _WINDOW_WORDS, 0) // _STRIDE_WORDS) + 1
        self.owners = arrays.owners(counts)
        self.first_windows = arrays.lengths_to_offsets(counts)[:-1]
        starts = offsets[self.owners] + _STRIDE_WORDS * arrays.concat_ranges(0, counts)
        windows = sliding_window_view(
            np.pad(self.numbers, (0, _WINDOW_WORDS)), _WINDOW_WORDS
        )
        in_bounds = (
            np.arange(_WINDOW_WORDS) < (offsets[self.owners + 1] - starts)[:, None]
        )
        self.windows = np.where(in_bounds, windows[starts], self.padding).T

    def codes(self, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of word IDs and feature codes for each vocabulary chunk."""
        for start in range(0, self.padding + 1, _WORDS_PER_CHUNK):
            words = self._distinct[start : start + _WORDS_PER_CHUNK]
            word_indices, codes = (
                _ngram_codes(words) if kind == "grams" else _word_codes(words)
            )
            yield start + word_indices, codes


class _EmbeddingBags:
    """Maps each vocabulary word to the embedding table rows of its features."""

    def __init__(self, tokens: _TokenizedTexts, kind: str, features: np.ndarray):
        matches = []
        for word_ids, codes in tokens.codes(kind):
            rows = pc.index_in(codes, pa.array(features)).fill_null(-1).to_numpy()
            matches.append([word_ids[rows >= 0], rows[rows >= 0]])
        word_ids, rows = np.concatenate(matches, axis=1)
        self.counts = np.bincount(word_ids, minlength=tokens.padding + 1)
        self._rows = rows[np.argsort(word_ids, kind="stable")]
        self._starts = arrays.lengths_to_offsets(self.counts)

    def entries(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``word_ids`` and their embedding table rows."""
        counts = self.counts[word_ids]
        return (
            arrays.owners(counts),
            self._rows[arrays.concat_ranges(self._starts[word_ids], counts)],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with the selected feature codes and embeddings per feature kind."""

    features: dict[str, np.ndarray]
    embeddings: Weights
    network: AttentiveGru
    pooling: WindowPooling = WindowPooling()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        tokens = _TokenizedTexts(texts)
        logits = self._window_logits(tokens, self._bags(tokens))
        return sigmoid(self.pooling.text_logits(logits, tokens.first_windows))

    def _fit(
        self,
        tokens: _TokenizedTexts,
        labels: np.ndarray,
        num_rounds: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Train the network and embeddings in place, and return each window's final logit."""
        bags = self._bags(tokens)
        num_updates = num_rounds * _UPDATES_PER_SEARCH
        network_optimiser = Adam(self.network.weights, 0.02, num_updates)
        embedding_optimiser = Adam(
            self.embeddings, 0.3, num_updates, pooled=_FEATURE_KINDS
        )
        window_scores = sum(
            bag.counts[tokens.windows].sum(axis=0) for bag in bags.values()
        )
        for _ in range(num_rounds):
            top_windows = np.lexsort((-window_scores, tokens.owners))[
                tokens.first_windows
            ]
            for _ in range(_UPDATES_PER_SEARCH):
                text_ids = rng.integers(len(labels), size=_WINDOWS_PER_UPDATE)
                word_ids = tokens.windows[:, top_windows[text_ids]]
                entries = {
                    kind: bag.entries(word_ids.ravel()) for kind, bag in bags.items()
                }
                entries = {
                    kind: _apply_feature_dropout(*pairs, rng)
                    for kind, pairs in entries.items()
                }
                inputs = self._vectors(entries, word_ids.size).reshape(
                    *word_ids.shape, -1
                )
                gradients, d_inputs = self.network.gradients(inputs, labels[text_ids])
                network_optimiser.update(gradients)
                embedding_optimiser.update(
                    self._embedding_gradients(
                        entries, d_inputs.reshape(word_ids.size, -1)
                    )
                )
            window_scores = self._window_logits(tokens, bags)
        return window_scores

    def _bags(self, tokens: _TokenizedTexts) -> dict[str, _EmbeddingBags]:
        return {
            kind: _EmbeddingBags(tokens, kind, self.features[kind])
            for kind in _FEATURE_KINDS
        }

    def _window_logits(
        self, tokens: _TokenizedTexts, bags: dict[str, _EmbeddingBags]
    ) -> np.ndarray:
        word_ids = np.arange(tokens.padding + 1)
        entries = {kind: bag.entries(word_ids) for kind, bag in bags.items()}
        vectors = self._vectors(entries, len(word_ids))
        num_windows = len(tokens.owners)
        batches = np.array_split(
            tokens.windows, num_windows // _WINDOWS_PER_PASS + 1, axis=1
        )
        return np.concatenate(
            [self.network.logits(vectors.take(batch, axis=0)) for batch in batches]
        )

    def _vectors(self, entries: dict[str, tuple], num_words: int) -> np.ndarray:
        vectors = np.zeros(
            (num_words, len(_FEATURE_KINDS) * _EMBEDDING_DIM), np.float32
        )
        for kind, block in zip(_FEATURE_KINDS, np.hsplit(vectors, len(_FEATURE_KINDS))):
            positions, rows = entries[kind]
            np.add.at(block, positions, self.embeddings[kind][rows])
        return vectors

    def _embedding_gradients(
        self, entries: dict[str, tuple], d_inputs: np.ndarray
    ) -> Weights:
        gradients = {
            kind: np.zeros_like(table) for kind, table in self.embeddings.items()
        }
        for kind, block in zip(
            _FEATURE_KINDS, np.hsplit(d_inputs, len(_FEATURE_KINDS))
        ):
            positions, rows = entries[kind]
            np.add.at(gradients[kind], rows, block[positions])
        return gradients


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=2000, text_bytes=6 * 2**20),
    num_rounds: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1) from ``text``.

    The sample is capped at ``limits`` per class, and null labels are ignored. Only words and
    n-grams significantly associated with the label get embeddings. If there are none, for example
    when a class is missing, all texts get the same low score.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("label")
    )
    sample = labelled_sample(documents, binary_labels, limits, seed)
    return fit_on_sample(
        sample,
        lambda texts, is_toxic: fit_on_texts(
            texts, is_toxic.to_numpy(False), num_rounds, seed
        ),
    )


def fit_on_texts(
    texts: pa.Array, is_toxic: np.ndarray, num_rounds: int, seed: int
) -> ToxicityModel:
    """Train on in-memory texts, selecting each text's highest-scoring window once per round."""
    tokens = _TokenizedTexts(texts)
    rng = np.random.default_rng(seed)
    features = {
        kind: _select_features(tokens, kind, is_toxic) for kind in _FEATURE_KINDS
    }
    embeddings = {
        kind: np.zeros((len(features[kind]), _EMBEDDING_DIM), np.float32)
        for kind in _FEATURE_KINDS
    }
    model = ToxicityModel(
        features,
        embeddings,
        AttentiveGru(len(_FEATURE_KINDS) * _EMBEDDING_DIM, _HIDDEN_DIM, rng),
    )
    if not any(map(len, features.values())):
        return model
    logits = model._fit(tokens, is_toxic, num_rounds, rng)
    return replace(
        model, pooling=WindowPooling.fit(logits, tokens.first_windows, is_toxic)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The full ``text`` is the only input. Null or empty texts get the same low score as texts of
    out-of-vocabulary words. Rows are scored independently, so duplicates are preserved. Existing
    ``score`` and ``predicted`` columns are replaced, and all other columns pass through.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = broadcast_model.value.scores(texts)
        return [scores, (scores >= threshold).astype(np.int32)]

    output_schema = "score double, predicted int"
    return with_computed(
        documents, predict_batch, [sanitize_utf8()], output_schema, _SLICE_BYTES
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter out rows flagged by :func:`score_toxicity`, preserving all input columns."""
    nested = documents.select("text", struct("*").alias("row"))
    return (
        score_toxicity(nested, model, threshold)
        .filter(col("predicted") == 0)
        .select("row.*")
    )


def _apply_feature_dropout(
    positions: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> tuple:
    keep_mask = rng.random(len(positions)) > _FEATURE_DROPOUT
    return positions[keep_mask], rows[keep_mask]


def _plain_words(texts: pa.Array) -> Words:
    data, offsets = arrays.string_bytes(pc.utf8_lower(texts))
    return Words.of(
        arrays.strings_from_bytes(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets
        )
    )


def _word_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(words)), arrays.hash_strings(words)


def _ngram_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and packed byte n-grams, padding each word with a space on both sides."""
    data, offsets = arrays.string_bytes(pc.binary_join_element_wise("", words, "", " "))
    word_indices, codes = [], []
    for size in _NGRAM_BYTES:
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        word_indices.append(arrays.owners(counts))
        codes.append(
            arrays.load_bytes(data, arrays.concat_ranges(offsets[:-1], counts), size)
        )
    return np.concatenate(word_indices), np.concatenate(codes)


def _select_features(
    tokens: _TokenizedTexts, kind: str, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the feature codes most significantly overrepresented in toxic texts, by G-test."""
    toxic_mask = np.repeat(is_toxic, tokens.lengths)
    if toxic_mask.all() or not toxic_mask.any():
        return np.empty(0, np.uint64)
    ids_by_class = (tokens.numbers[toxic_mask], tokens.numbers[~toxic_mask])
    word_counts = np.array(
        [np.bincount(word_ids, minlength=tokens.padding) for word_ids in ids_by_class]
    )
    unique_codes, code_counts = np.empty(0, np.uint64), np.empty((2, 0))
    for word_ids, codes in tokens.codes(kind):
        unique_codes, inverse = np.unique(
            np.append(unique_codes, codes), return_inverse=True
        )
        code_counts = [
            np.bincount(inverse, counts)
            for counts in np.append(code_counts, word_counts[:, word_ids], axis=1)
        ]
    toxic_counts, clean_counts = code_counts
    toxic_rate = toxic_mask.mean()
    totals = toxic_counts + clean_counts
    g_statistic = (
        2 * toxic_counts * np.log(np.maximum(toxic_counts, 1) / (totals * toxic_rate))
    )
    g_statistic += (
        2
        * clean_counts
        * np.log(np.maximum(clean_counts, 1) / (totals * (1 - toxic_rate)))
    )
    is_overrepresented = (
        toxic_counts * (1 - toxic_rate) > _MIN_RATE_RATIO * clean_counts * toxic_rate
    )
    significant = np.flatnonzero(is_overrepresented & (g_statistic >= _MIN_G_STATISTIC))
    top_indices = np.argsort(-g_statistic[significant], kind="stable")[:_MAX_FEATURES]
    return unique_codes[significant[top_indices]]
