"""Handle data skew caused by hot keys such as shared accounts, bots and hit songs."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from playlytics.sources.literals import literal_rows

MIN_HOT_ROWS_SETTING = "spark.playlytics.minHotKeyRows"
"""Session config key for the row count at or below which a key is not worth splitting."""

MAX_BROADCAST_ROWS = 1_000_000

TASK = "_task"
"""Partition ID column that :func:`apply_by_key` adds when ``gather_by`` is set."""

_DEFAULT_MIN_HOT_ROWS = 20_000
_BUCKETS_PER_TASK = 16


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions.

    Pass this explicitly when repartitioning for a compute-heavy step with a small input. Otherwise,
    adaptive query execution (AQE) coalesces partitions by input size and leaves most cores idle.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored_bytes(scan: DataFrame) -> int:
    """Return the size in bytes of a plain file scan from plan statistics, without reading data."""
    return int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_sizes: Mapping[int, int] | None = None,
    num_tasks: int | None = None,
) -> Column | None:
    """Return a predicate matching keys whose row count exceeds the per-task average.

    Returns ``None`` if there are no hot keys. Triggers one Spark job over the key columns. Rows
    are counted per hash bucket rather than per key, so the amount shuffled and collected depends
    on the number of tasks, not the data volume. The few non-hot keys that share a bucket with a
    hot key are also treated as hot.

    Pass precomputed ``bucket_sizes`` to skip the job. ``num_tasks`` defaults to the session's
    number of shuffle partitions.
    """
    spark = rows.sparkSession
    bucket = _bucket(spark, keys)
    if bucket_sizes is None:
        bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    limit = _hot_key_threshold(
        spark, sum(bucket_sizes.values()), num_tasks or shuffle_tasks(spark)
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > limit
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def apply_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[DataFrame], DataFrame],
    hot_key_func: Callable[[DataFrame], DataFrame] | None = None,
    gather_by: str | None = None,
) -> DataFrame:
    """Apply the per-key transformation ``func``, using a single shuffle for non-hot keys.

    Non-hot keys are repartitioned once, and all steps reuse that partitioning. Hot keys are passed
    to ``hot_key_func`` without repartitioning. It defaults to ``func``, in which case partial
    aggregation reduces them before each shuffle. Hot key detection eagerly triggers a Spark job.

    ``gather_by`` names a low-cardinality column in ``keys``, such as the date. Each of its values
    is colocated in as few tasks as its size allows, so the result can be written partitioned by
    that column without another shuffle. ``func`` should then include :data:`TASK` in its keys.
    """
    if gather_by is not None:
        return _apply_colocated(rows, keys, func, hot_key_func or func, gather_by).drop(
            TASK
        )
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return func(rows.repartition(*keys))
    non_hot = func(rows.filter(~is_hot).repartition(*keys))
    return non_hot.unionByName((hot_key_func or func)(rows.filter(is_hot)))


def fits_broadcast(row_count: int) -> bool:
    """Check whether ``row_count`` rows of a few numeric columns are small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def join_per_key(
    rows: DataFrame,
    aggregated: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_count: int | None = None,
) -> DataFrame:
    """Perform a skew-tolerant join of ``rows`` to an aggregate with one row per key.

    AQE only splits a skewed join partition if both sides come directly from a shuffle. An aggregate
    is already partitioned by the join key and would not be reshuffled, so it is rebalanced first.
    If it is small at runtime, Spark broadcasts it instead. Spark skips skew join optimization when
    the next step reuses the join's partitioning, so do not aggregate by ``keys`` right afterwards.

    For a numeric aggregate, pass ``key_count`` as an upper bound on its row count. If that is small
    enough to broadcast, ``rows`` is not shuffled at all.
    """
    is_small = key_count is not None and fits_broadcast(key_count)
    return rows.join(
        aggregated.hint("broadcast" if is_small else "rebalance"), list(keys), how
    )


def _bucket(spark: SparkSession, keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_BUCKETS_PER_TASK * shuffle_tasks(spark)))


def _hot_key_threshold(spark: SparkSession, row_count: int, num_tasks: int) -> float:
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
    return max(min_hot_rows, row_count / num_tasks)


def _apply_colocated(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[DataFrame], DataFrame],
    hot_key_func: Callable[[DataFrame], DataFrame],
    gather_by: str,
) -> DataFrame:
    """Apply the per-key transformations with rows colocated by ``gather_by``.

    A single scan counts both key buckets and groups. Groups are identified by hash to handle nulls.
    """
    spark = rows.sparkSession
    group = xxhash64(gather_by)
    hashes = rows.select(_bucket(spark, keys).alias("bucket"), group.alias("group"))
    counts = (
        hashes.groupingSets([["bucket"], ["group"]], "bucket", "group")
        .count()
        .collect()
    )
    bucket_sizes = {
        row.bucket: row["count"] for row in counts if row.bucket is not None
    }
    group_sizes = {row.group: row["count"] for row in counts if row.group is not None}
    num_tasks = _colocation_tasks(spark)
    is_hot = find_hot_keys(rows, keys, bucket_sizes, num_tasks)
    if is_hot is None:
        return func(_assign_balanced_tasks(rows, keys, group, group_sizes, num_tasks))
    non_hot = func(
        _assign_balanced_tasks(
            rows.filter(~is_hot), keys, group, group_sizes, num_tasks
        )
    )
    hot = hot_key_func(rows.filter(is_hot).withColumn(TASK, lit(0)))
    return non_hot.unionByName(hot.hint("rebalance", gather_by))


def _colocation_tasks(spark: SparkSession) -> int:
    """Return twice the shuffle partition count, as tasks sort for both the transform and the write.

    Doubling never crosses the bypass merge threshold, above which map tasks also buffer output.
    """
    configured = shuffle_tasks(spark)
    bypass_limit = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return (
        2 * configured
        if configured > bypass_limit
        else min(2 * configured, bypass_limit)
    )


def _assign_balanced_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    group: Column,
    sizes: Mapping[int, int],
    num_tasks: int,
) -> DataFrame:
    """Repartition into equal offset ranges, hashing each key into its group's contiguous range."""
    spark = rows.sparkSession
    total_rows = max(1, sum(sizes.values()))
    rows_per_task = math.ceil(_hot_key_threshold(spark, total_rows, num_tasks))
    ranges = zip(sizes, sizes.values(), accumulate(sizes.values(), initial=0))
    # There is one row per group (e.g. per day), so this is always small enough to broadcast.
    ranges_df = broadcast(
        literal_rows(spark, ranges, "_group long, _size long, _start long")
    )
    key_offset = col("_start") + pmod(xxhash64(*keys), "_size")
    return (
        rows.join(ranges_df, group == col("_group"))
        .select(*rows.columns, (key_offset / rows_per_task).cast("int").alias(TASK))
        .repartitionById(math.ceil(total_rows / rows_per_task), TASK)
    )
