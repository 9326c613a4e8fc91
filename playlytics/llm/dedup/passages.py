"""Remove passages that also occur in an earlier document, using super-k-mer partitioning.

A window's *minimiser* is the smallest hash among its short word n-grams, so equal windows have
equal minimisers. Consecutive windows usually share a minimiser and are shuffled to its bucket as
one packed string, a *super-k-mer*. Each word is therefore shuffled about three times, compressed,
rather than once per window. Each bucket sorts windows by their exact words, so hashes only
determine where a window is compared, never whether it is a duplicate.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, pmod, struct, when

from playlytics.llm import arrays
from playlytics.llm.batches import (
    prepare_workers,
    iter_slices,
    sanitize_utf8,
    with_computed,
)
from playlytics.llm.tables import checkpoint_and_clean_shuffles
from playlytics.llm.words import WORD_START_MASK, Words, window_hashes
from playlytics.operators.skew import shuffle_tasks
from playlytics.session import checkpoint_with_metrics

# Source location of a super-k-mer. Known duplicates are shuffled without their words.
_ORIGIN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4"), ("is_repeat", "?")]
)
_SPAN_SCHEMA = "doc_id long, start int, end int"
_MINIMISER_WORDS = 3
_PACKED_BYTES_PER_FLUSH = 2**25
_LOAD_SAMPLES_PER_BUCKET = 256
_HOT_SLOTS = 2**24


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 13, bucket_windows: int = 2**18
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs under a smaller ``doc_id``.

    Adds ``n_words`` and ``n_removed``, both counted in input words. Windows are matched against the
    original input, and repeats within one document are kept. Texts with nothing to remove,
    including null and empty ones, are returned unchanged; in the others, the remaining words keep
    the whitespace that follows them. Rows that share a ``doc_id`` are not deduplicated against each
    other and have the same positions removed. Rows with a null ``doc_id`` are excluded from
    matching. Other columns pass through, except that existing ``n_words`` and ``n_removed`` are
    overwritten. ``bucket_windows`` bounds per-task memory and does not affect the result.
    """
    spans = repeated_spans(documents, window_words, bucket_windows)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    rows = documents.select("doc_id", "text", struct("*").alias("row"))
    joined = rows.join(checkpoint_and_clean_shuffles(spans_by_doc), "doc_id", "left")
    output_schema = "rest string, n_words long, n_removed long"
    cleaned = with_computed(
        joined, _remove_spans, [sanitize_utf8(), col("spans")], output_schema
    )
    row = col("row").withField("text", coalesce("rest", "text"))
    row = row.withField("n_words", col("n_words")).withField(
        "n_removed", col("n_removed")
    )
    return cleaned.select(row.alias("row")).select("row.*")


def repeated_spans(
    documents: DataFrame, window_words: int, bucket_windows: int
) -> DataFrame:
    """Return half-open spans (``doc_id``, ``start``, ``end``) of repeated words; may overlap."""
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitize_utf8().alias("text")
    )
    partitioner = spark.sparkContext.broadcast(
        _build_partitioner(texts, window_words, bucket_windows)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_shuffle_blocks(
            map(partitioner.value.super_kmers, _slice_batches(batches))
        )

    def find_repeats(blocks: pa.Table) -> pa.Table:
        return _repeats_in_bucket(blocks, window_words)

    # Bucket assignment depends on neighbouring texts, so task retries need the same row order.
    ordered = texts.sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(
        pack_batches, "bucket int, origins binary, words binary"
    )
    partitioned = blocks.repartitionById(shuffle_tasks(spark), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(find_repeats, _SPAN_SCHEMA)


class _Windows:
    """Sliding word windows and their minimisers for a batch of texts."""

    def __init__(self, texts: pa.Array, size: int):
        self.words = Words.of(texts)
        self.word_hashes = arrays.hash_strings(self.words.items)
        self.starts, self.texts = self.words.windows(size)
        width = min(_MINIMISER_WORDS, size)
        min_hashes = window_hashes(self.word_hashes, width)
        num_ngrams = 1
        while step := min(num_ngrams, size - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
            num_ngrams = num_ngrams + step
        self.minimisers = arrays.mix64(min_hashes[self.starts]).view(np.int64)


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to buckets by minimiser, or by full-window hash for hot minimisers."""

    window_words: int
    buckets: int
    hot_slots: np.ndarray

    def super_kmers(
        self, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the bucket, origin and words of each super-k-mer in ``rows``."""
        windows = _Windows(rows["text"], self.window_words)
        partition_keys = windows.minimisers
        if len(self.hot_slots):
            slots = partition_keys % _HOT_SLOTS
            is_hot = (
                self.hot_slots.take(self.hot_slots.searchsorted(slots), mode="clip")
                == slots
            )
            full_hashes = window_hashes(windows.word_hashes, self.window_words).view(
                np.int64
            )
            partition_keys = np.where(
                is_hot, full_hashes[windows.starts], partition_keys
            )
        runs = arrays.run_starts(windows.texts, partition_keys)
        starts = windows.starts[runs]
        texts = windows.texts[runs]
        origins = np.zeros(len(runs), _ORIGIN_DTYPE)
        origins["doc_id"] = ids = rows["doc_id"].to_numpy()[texts]
        origins["start"] = starts - windows.words.offsets[texts]
        origins["length"] = (
            np.diff(runs, append=len(partition_keys)) + self.window_words - 1
        )
        packed = windows.words.joined(starts, origins["length"])

        # Only the earliest of identical super-k-mers is compared, so copies cannot skew a bucket.
        distinct, codes = arrays.factorize(packed)
        min_ids = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, codes, ids)
        origins["is_repeat"] = is_repeat = ids > min_ids[codes]
        known_repeats = _merge_origins(
            origins[is_repeat], starts[is_repeat], texts[is_repeat]
        )
        repeat_keys = arrays.mix64(known_repeats["doc_id"].astype(np.uint64)).view(
            np.int64
        )
        delimited = pc.binary_join_element_wise(packed.filter(~is_repeat), "", " ")
        return (
            np.append(partition_keys[runs[~is_repeat]], repeat_keys) % self.buckets,
            np.append(origins[~is_repeat], known_repeats),
            pa.concat_arrays([delimited, pa.repeat("", len(known_repeats))]),
        )


def _merge_origins(
    origins: np.ndarray, starts: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Merge consecutive origins that overlap or are adjacent within the same text."""
    ends = starts + origins["length"]
    group_starts = arrays.run_starts(texts, np.cumsum(starts > np.roll(ends, 1)))
    merged = origins[group_starts]
    merged["length"] = np.maximum.reduceat(ends, group_starts) - starts[group_starts]
    return merged


def _build_partitioner(
    texts: DataFrame, window_words: int, bucket_windows: int
) -> _WindowPartitioner:
    """Choose the bucket count and find hot minimisers, which each exceed an eighth of a bucket.

    Both are estimated from evenly spaced windows across all texts and only affect load balancing.
    """
    stride = math.ceil(bucket_windows / _LOAD_SAMPLES_PER_BUCKET)

    def sample_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _slice_batches(batches):
            minimisers = _Windows(rows["text"], window_words).minimisers
            yield pa.record_batch({"minimiser": minimisers[::stride]})

    sampled = texts.select("text").mapInArrow(sample_minimisers, "minimiser long")
    counts = sampled.groupBy("minimiser").count()
    is_hot = col("count") * stride * 8 > bucket_windows
    slot = when(is_hot, pmod("minimiser", lit(_HOT_SLOTS)).cast("int")).alias("slot")
    loads = counts.groupBy(slot).agg((F.sum("count") * stride).alias("windows"))
    loads, metrics = checkpoint_with_metrics(
        loads, windows=coalesce(F.sum("windows"), lit(0))
    )
    hot_slots = np.sort(loads.select("slot").dropna().toArrow()["slot"].to_numpy())
    num_buckets = max(
        math.ceil(metrics["windows"] / bucket_windows),
        4 * shuffle_tasks(texts.sparkSession),
    )
    return _WindowPartitioner(window_words, num_buckets, hot_slots)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in iter_slices(batch["text"]))


def _pack_shuffle_blocks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray, pa.Array]],
) -> Iterator[pa.RecordBatch]:
    """Buffer super-k-mers up to the flush threshold, then emit one compressed row per bucket."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += sum(column.nbytes for column in chunk)
        if buffered_bytes >= _PACKED_BYTES_PER_FLUSH:
            yield _compress_by_bucket(*zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _compress_by_bucket(*zip(*buffer))


def _compress_by_bucket(
    buckets: tuple[np.ndarray, ...],
    origins: tuple[np.ndarray, ...],
    words: tuple[pa.Array, ...],
) -> pa.RecordBatch:
    order = np.argsort(np.concatenate(buckets), kind="stable")
    sorted_buckets = np.concatenate(buckets)[order]
    sorted_origins = np.concatenate(origins)[order]
    data, offsets = arrays.string_bytes(pa.concat_arrays(words).take(order))
    compress = zstandard.ZstdCompressor(level=1).compress
    bucket_starts = arrays.run_starts(sorted_buckets)
    runs = list(pairwise([*bucket_starts.tolist(), len(sorted_buckets)]))
    compressed_words = [compress(data[offsets[a] : offsets[b]]) for a, b in runs]
    byte_planes = sorted_origins.view(np.uint8).reshape(-1, _ORIGIN_DTYPE.itemsize)
    return pa.record_batch(
        {
            "bucket": sorted_buckets[bucket_starts].astype(np.int32),
            "origins": pa.array(
                [compress(byte_planes[a:b].T.tobytes()) for a, b in runs], pa.binary()
            ),
            "words": pa.array(compressed_words, pa.binary()),
        }
    )


def _repeats_in_bucket(blocks: pa.Table, window_words: int) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(chunk), np.uint8)
        for chunk in blocks["origins"].to_pylist()
    ]
    rows = np.concatenate(
        [chunk.reshape(_ORIGIN_DTYPE.itemsize, -1) for chunk in byte_planes], axis=1
    ).T
    origins = np.frombuffer(rows.tobytes(), _ORIGIN_DTYPE)
    known_repeats = origins[origins["is_repeat"]]
    origins = origins[~origins["is_repeat"]]
    text = b"".join(map(decompress, blocks["words"].to_pylist()))
    tokens = Words.of(arrays.strings_from_bytes(text, np.array([0, len(text)]))).items
    words = Words(tokens, arrays.lengths_to_offsets(origins["length"]))

    starts, kmers = words.windows(window_words)
    repeats = np.sort(
        _repeated_windows(words, starts, origins["doc_id"][kmers], window_words)
    )
    runs = arrays.run_starts(kmers[repeats], repeats - np.arange(len(repeats)))
    first_windows = repeats[runs]
    new_repeats = origins[kmers[first_windows]]
    new_repeats["start"] += starts[first_windows] - words.offsets[kmers[first_windows]]
    new_repeats["length"] = np.diff(runs, append=len(repeats)) + window_words - 1
    spans = np.concatenate([known_repeats, new_repeats])
    ids = spans["doc_id"].copy()
    span_starts = spans["start"].copy()
    return pa.table(
        {"doc_id": ids, "start": span_starts, "end": span_starts + spans["length"]}
    )


def _repeated_windows(
    words: Words, starts: np.ndarray, ids: np.ndarray, size: int
) -> np.ndarray:
    """Return indices of windows that also occur under a smaller id, skipping unique hashes."""
    hashes = window_hashes(arrays.hash_strings(words.items), size)[starts]
    order = np.argsort(hashes)
    hash_counts = np.diff(arrays.run_starts(hashes[order]), append=len(order))
    candidates = order[np.repeat(hash_counts > 1, hash_counts)]
    _, codes = arrays.factorize(
        words.joined(starts[candidates], np.full(len(candidates), size))
    )
    order = np.lexsort((ids[candidates], codes))
    candidates = candidates[order]
    group_starts = arrays.run_starts(codes[order])
    min_ids = np.repeat(
        ids[candidates[group_starts]], np.diff(group_starts, append=len(candidates))
    )
    return candidates[ids[candidates] > min_ids]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    """Return each remaining text (null if unchanged) with its total and removed word counts."""
    words = Words.cut(pc.ascii_ltrim_whitespace(texts), WORD_START_MASK)
    text_indices = arrays.owners(pc.list_value_length(spans).fill_null(0).to_numpy())
    starts, ends = (
        np.minimum(
            words.offsets[text_indices] + bound.to_numpy(),
            words.offsets[text_indices + 1],
        )
        for bound in spans.flatten().flatten()
    )
    keep_mask = ~arrays.coverage_mask(starts, ends, len(words.items))
    data, offsets = arrays.string_bytes(words.items.filter(keep_mask))
    kept_offsets = arrays.lengths_to_offsets(keep_mask)[words.offsets]
    remaining_texts = pc.ascii_rtrim_whitespace(
        arrays.strings_from_bytes(data, offsets[kept_offsets])
    )
    removed_counts = words.counts - np.diff(kept_offsets)
    return [
        pc.if_else(removed_counts > 0, remaining_texts, None),
        words.counts,
        removed_counts,
    ]
