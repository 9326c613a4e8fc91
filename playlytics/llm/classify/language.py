"""Language identification using a CNN over fixed-length byte windows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playlytics.llm import arrays
from playlytics.llm.batches import sanitize_utf8, with_computed
from playlytics.llm.classify.convolution import ByteConvolution
from playlytics.llm.classify.training import (
    Adam,
    SampleLimits,
    fit_on_sample,
    labelled_sample,
    softmax,
)

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_WINDOWS_PER_STEP = 64
_MIN_CROP_BYTES = 12


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and the language label of each output class."""

    languages: Sequence[str]
    network: ByteConvolution

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and probability, weighting its windows by letter count."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        has_letter = _has_letter(texts)
        if not self.languages:
            return labels.repeat(len(texts)), np.zeros(len(texts))
        data, offsets = _padded_bytes(texts)
        stride = _WINDOW_BYTES - self.network.reach + 1
        counts = np.diff(offsets) // stride + 1
        text_ids = arrays.owners(counts)
        windows = _extract_windows(
            data,
            offsets[text_ids] + stride * arrays.concat_ranges(0, counts),
            offsets[text_ids + 1],
        )
        batches = np.array_split(windows, len(windows) // _WINDOWS_PER_STEP + 1)
        logits = np.concatenate([self.network.logits(batch) for batch in batches])
        letter_counts = (
            np.count_nonzero(windows >= ord("a"), axis=1, keepdims=True) + 1e-6
        )
        window_offsets = arrays.lengths_to_offsets(counts)[:-1]
        mean_logits = np.add.reduceat(
            logits * letter_counts, window_offsets
        ) / np.add.reduceat(letter_counts, window_offsets)
        probs = softmax(mean_logits) * has_letter[:, None]
        return labels[np.where(has_letter, probs.argmax(axis=1), -1)], probs.max(axis=1)


def fit_language_model(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(rows=1000, text_bytes=2**21),
    kernel_sizes: Sequence[int] = (2, 3, 4),
    filters_per_size: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, sampling up to ``limits`` per language.

    Rows with no ID, no language or no letters are ignored. Training samples languages uniformly and
    randomly crops some windows so that the model also handles short texts.
    """

    def fit(texts: pa.Array, labels: pa.Array) -> LanguageModel:
        has_letter = _has_letter(texts)
        rng = np.random.default_rng(seed)
        languages, class_ids = arrays.factorize(labels.filter(has_letter))
        network = ByteConvolution(len(languages), kernel_sizes, filters_per_size, rng)
        if len(languages) > 1:
            _train(
                network, texts.filter(has_letter), np.bincount(class_ids), steps, rng
            )
        return LanguageModel(languages.to_pylist(), network)

    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    return fit_on_sample(labelled_sample(documents, labels, limits, seed), fit)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full ``text`` as the only input.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Ties go to the first language in code point order. Rows are scored
    independently, so duplicates are preserved. Existing ``lang_pred`` and ``score`` columns are
    replaced, and all other columns pass through.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    output_schema = "lang_pred string, score double"
    return with_computed(
        documents,
        lambda texts: broadcast_model.value.predict(texts),
        [sanitize_utf8()],
        output_schema,
    )


def _train(
    network: ByteConvolution,
    texts: pa.Array,
    class_sizes: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the network on random windows of ``texts``, which must be sorted by class."""
    data, offsets = _padded_bytes(texts)
    class_offsets = arrays.lengths_to_offsets(class_sizes)
    optimiser = Adam(network.weights, 0.03, steps)
    for _ in range(steps):
        class_ids = rng.integers(len(class_sizes), size=_WINDOWS_PER_STEP)
        text_ids = rng.integers(class_offsets[class_ids], class_offsets[class_ids + 1])
        text_starts = offsets[text_ids]
        text_ends = offsets[text_ids + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - _MIN_CROP_BYTES, text_starts + 1)
        )
        crop_lengths = rng.integers(
            _MIN_CROP_BYTES, 3 * _WINDOW_BYTES // 2, len(starts)
        )
        windows = _extract_windows(
            data, starts, np.minimum(starts + crop_lengths, text_ends)
        )
        optimiser.update(network.gradients(windows, class_ids))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)


def _padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, each prefixed with a space.

    The buffer is zero-padded so that a full window can be read from any offset.
    """
    data, offsets = arrays.string_bytes(
        pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    return np.append(data, np.zeros(_WINDOW_BYTES, np.uint8)), offsets


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(data, _WINDOW_BYTES)[starts]
    windows[np.arange(_WINDOW_BYTES) >= (ends - starts)[:, None]] = ord(" ")
    return windows
