"""Quality filters based on tokeniser fertility: reject text that public vocabularies fit poorly.

Garbled text needs many tokens per character or falls back to bytes, and padded or templated text
has low token entropy. Typical values vary widely between languages, so each has its own thresholds.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from playlytics.llm import arrays
from playlytics.llm.batches import sanitize_utf8, with_computed
from playlytics.llm.repetition import BASE_COUNTS, base_counts
from playlytics.llm.tokens.fertility import Vocabulary
from playlytics.llm.tokens.vocabularies import WORD_SLICE_BYTES
from playlytics.llm.words import Words
from playlytics.operators.skew import join_per_key
from playlytics.session import checkpoint, checkpoint_with_metrics

# Per-script defaults for groups with too few documents to fit bands: (minimum characters per token,
# maximum byte fallback share) expected of prose. Unlisted scripts are treated as "Other".
_SCRIPT_LIMITS = {
    "Other": (0.25, 1.0),
    "Latin": (1.3, 0.3),
    "Cyrillic": (1.0, 0.3),
    "Greek": (0.7, 0.5),
    "Arabic": (0.6, 0.6),
    "Hebrew": (0.6, 0.6),
    "Devanagari": (0.4, 0.9),
    "Thai": (0.4, 0.9),
    "Han": (0.4, 0.9),
    "Hiragana": (0.4, 0.9),
    "Hangul": (0.4, 0.9),
}
_MAX_CHARS_PER_TOKEN = 10.0
_MIN_ENTROPY = 0.5
# Minimum distance between the median and each bound of a fitted band, per metric.
_MIN_MARGINS = {
    "chars_per_token": 0.35,
    "byte_fallback_share": 0.1,
    "token_entropy": 0.05,
}
_RESOLUTION = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and settings for fitting the per-group bands."""

    min_words: int = 50
    max_repeated_percent: int = 50
    interquartile_ranges: float = 4.0
    min_group_documents: int = 30


def evaluate_quality(
    documents: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``base_failed``, ``rejected_for`` and ``kept`` for each row.

    A document is kept if it passes the base length and repetition rules and falls within the bands
    of its group: its ``lang`` or, if that is null or missing, its dominant script. Bands are fitted
    on all of the group's documents that pass the base rules; small groups use wide per-script
    defaults. Null or empty text has counts of 0 and fails the base rules. Duplicate rows are
    preserved and get the same result. Other columns are ignored.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    metrics = compute_text_metrics(documents, vocabulary_paths).withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
            "group": coalesce("lang", concat(lit("script:"), "script")),
        }
    )
    metrics = checkpoint(metrics)
    bands = compute_rejection_bands(metrics.filter(~col("base_failed")), rules)
    bands, band_stats = checkpoint_with_metrics(bands, groups=count("*"))
    joined = join_per_key(metrics, bands, ["group"], "left", band_stats["groups"])
    reasons = array_compact(
        array(*(when(~_is_within_bounds(name), name) for name in _MIN_MARGINS))
    )
    is_kept = ~col("base_failed") & (size(reasons) == 0)
    return joined.select(
        *metrics.columns, reasons.alias("rejected_for"), is_kept.alias("kept")
    )


def compute_text_metrics(
    documents: DataFrame, vocabulary_paths: Sequence[str]
) -> DataFrame:
    """Return ``doc_id``, ``lang``, the base counts, ``script`` and the mean fertility metrics."""
    broadcast = documents.sparkSession.sparkContext.broadcast(
        [*map(Vocabulary, vocabulary_paths)]
    )

    def compute_batch_metrics(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        distinct, word_ids = arrays.factorize(words.items)
        counts = base_counts(texts, words, word_ids)
        distinct_np = distinct.to_numpy(False)
        stats = [
            vocab.measure(distinct_np, word_ids, words.offsets)
            for vocab in broadcast.value
        ]
        tokens, fallbacks, entropy = np.mean(stats, axis=0)
        ratios = np.array([counts[1], fallbacks, entropy]) / np.maximum(tokens, 1)
        return [*counts, _dominant_scripts(distinct, word_ids, words.counts), *ratios]

    lang = col("lang") if "lang" in documents.columns else lit(None)
    df = documents.select("doc_id", lang.cast("string").alias("lang"), "text")
    schema = ", ".join(
        [BASE_COUNTS, "script string", *(f"{name} double" for name in _MIN_MARGINS)]
    )
    return with_computed(
        df, compute_batch_metrics, [sanitize_utf8()], schema, WORD_SLICE_BYTES
    ).drop("text")


def compute_rejection_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``bands``, a map from metric to ``low`` and ``high`` bounds, for each large ``group``.

    Quartiles come from exact histograms of the rounded metrics, whose size is independent of the
    document count, so results are deterministic and no task has to hold an entire language.
    """
    rounded = (
        part
        for name in _MIN_MARGINS
        for part in (lit(name), F.round(name, _RESOLUTION))
    )
    values = metrics.select(
        "group", explode(create_map(*rounded)).alias("measure", "value")
    )
    window = Window.partitionBy("group", "measure")
    cdf = F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window)
    histogram = (
        values.groupBy("group", "measure", "value").count().withColumn("share", cdf)
    )
    q1, median, q3 = (
        F.min(when(col("share") >= q / 4, col("value"))) for q in (1, 2, 3)
    )
    min_margins = create_map(
        *(lit(part) for item in _MIN_MARGINS.items() for part in item)
    )
    margin = greatest(
        rules.interquartile_ranges * (q3 - q1), min_margins[col("measure")]
    )
    band = struct((median - margin).alias("low"), (median + margin).alias("high"))
    bounds = histogram.groupBy("group", "measure").agg(
        band.alias("band"), F.sum("count").alias("count")
    )
    large_groups = bounds.filter(col("count") >= rules.min_group_documents).groupBy(
        "group"
    )
    return large_groups.agg(
        map_from_entries(collect_list(struct("measure", "band"))).alias("bands")
    )


def _is_within_bounds(metric: str) -> Column:
    """Check a metric against its band. Low byte fallback and high entropy are never rejected."""
    by_script = create_map(
        *(lit(x) for script, row in _SCRIPT_LIMITS.items() for x in (script, [*row]))
    )
    limits = by_script[col("script")]
    band = col("bands")[metric]
    value = col(metric)
    if metric == "byte_fallback_share":
        return value <= coalesce(band["high"], limits[1])
    if metric == "token_entropy":
        return value >= coalesce(band["low"], lit(_MIN_ENTROPY))
    high = coalesce(band["high"], lit(_MAX_CHARS_PER_TOKEN))
    return value.between(coalesce(band["low"], limits[0]), high)


def _dominant_scripts(
    distinct: pa.Array, word_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each text's most common script, based on the first character of each word."""
    data, offsets = arrays.string_bytes(distinct)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    initials = code_points[arrays.lengths_to_offsets(data >> 6 != 0b10)[offsets[:-1]]]
    width = len(_SCRIPT_LIMITS) + 1
    bins = (
        arrays.owners(counts) * width
        + _build_script_lookup().take(initials, mode="clip")[word_ids]
    )
    script_counts = np.bincount(bins, minlength=len(counts) * width).reshape(-1, width)
    return np.array(list(_SCRIPT_LIMITS), object)[script_counts[:, :-1].argmax(axis=1)]


@cache
def _build_script_lookup() -> np.ndarray:
    """Map each BMP code point to its script index. Non-letters map to one past the last index."""
    bmp_chars = "".join(map(chr, range(0x10000)))
    lookup = np.full(len(bmp_chars), len(_SCRIPT_LIMITS))
    for index, name in enumerate(_SCRIPT_LIMITS):
        for match in regex.finditer(
            r"\p{L}+" if name == "Other" else rf"\p{{{name}}}+", bmp_chars
        ):
            lookup[match.start() : match.end()] = index
    return lookup
