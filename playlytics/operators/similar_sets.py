"""Find near-duplicate sets using MinHash LSH banding followed by exact verification.

See Broder, "On the resemblance and containment of documents" (1997).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from playlytics.operators.pairs import distinct_pairs
from playlytics.operators.skew import join_per_key, shuffle_tasks
from playlytics.session import checkpoint


def bands_needed(
    similarity: float, hashes_per_band: int, false_negative_rate: float
) -> int:
    """Return the minimum number of bands that meets ``false_negative_rate`` at ``similarity``."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(similarity**hashes_per_band))
    )


def similar_sets(
    elements: DataFrame,
    threshold: float,
    min_size: int = 1,
    hashes_per_band: int = 4,
    false_negative_rate: float = 0.01,
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least ``threshold``.

    There are no false positives, and the returned metrics are exact. A pair at the threshold is
    missed with probability ``false_negative_rate``, which drops rapidly as similarity increases.

    Args:
        elements: Non-null rows of ``set_id`` and ``element``. Duplicates are ignored, and elements
            are compared by their 64-bit hash.
        threshold: Minimum similarity. Must be greater than 0.
        min_size: Minimum set size. Smaller sets are ignored.
        hashes_per_band: Number of hashes that must all match for two sets to be a candidate pair.
            Higher values yield fewer spurious candidates but require more bands.
        false_negative_rate: Probability of missing a pair exactly at the threshold.

    Returns:
        Pairs with ``set_a`` < ``set_b``, their ``shared`` element count and their ``similarity``.
    """
    digest = xxhash64("element").alias("digest")
    digests = checkpoint(elements.select("set_id", digest).distinct())
    set_key = struct(count("*").alias("size"), bit_xor("digest").alias("fingerprint"))
    sets = checkpoint(
        digests.groupBy("set_id")
        .agg(set_key.alias("content"))
        .filter(_size("content") >= min_size)
    )
    # Deduplicate identical sets (e.g. from bot farms) so each is searched and verified only once.
    unique_sets = sets.groupBy("content").agg(F.min("set_id").alias("set_id"))
    members = checkpoint(
        join_per_key(digests, unique_sets, ["set_id"]).select("content", "digest")
    )
    candidates = _find_candidate_pairs(
        members,
        bands_needed(threshold, hashes_per_band, false_negative_rate),
        hashes_per_band,
    )
    similar_pairs = (
        _verify_candidates(candidates, members, threshold)
        .join(sets.toDF("one", "item_a"), "item_a")
        .join(sets.toDF("other", "item_b"), "item_b")
        .select(least("one", "other"), greatest("one", "other"), "shared", "similarity")
    )
    sets_by_key = sets.select("content", struct("set_id", "content.size")).toDF(
        "group", "item"
    )
    identical_pairs = distinct_pairs(sets_by_key).select(
        "item_a.set_id", "item_b.*", lit(1.0)
    )
    return similar_pairs.union(identical_pairs).toDF(
        "set_a", "set_b", "shared", "similarity"
    )


def _size(column_name: str) -> Column:
    return col(column_name)["size"]


def _find_candidate_pairs(
    members: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return pairs of sets whose MinHash values all match in at least one band."""
    min_hashes = (
        F.min(xxhash64("digest", "band", lit(i))) for i in range(hashes_per_band)
    )
    # Range partitioning colocates a typical set for partial aggregation but splits a huge one.
    buckets = (
        members.select("content.*", "digest")
        .repartitionByRange(
            shuffle_tasks(members.sparkSession), "fingerprint", "digest"
        )
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("size", "fingerprint", "band")
        .agg(xxhash64(*min_hashes).alias("group"))
        .select("group", struct("size", "fingerprint").alias("item"))
    )
    return distinct_pairs(checkpoint(buckets))


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Compute exact ``shared`` and ``similarity`` values and keep pairs that meet ``threshold``."""
    size_a = _size("item_a")
    size_b = _size("item_b")
    intersection_size = col("shared")
    # Set keys sort by size first, so item_a is the smaller set and the cheaper one to expand.
    return (
        candidates.filter(size_a / size_b >= threshold)
        .join(members.toDF("item_a", "digest"), "item_a")
        .join(members.toDF("item_b", "digest"), ["item_b", "digest"], "left_semi")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("shared"))
        .withColumn(
            "similarity", intersection_size / (size_a + size_b - intersection_size)
        )
        .filter(col("similarity") >= threshold)
    )
