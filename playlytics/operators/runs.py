"""Sessionize each key's activity into runs separated by inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from playlytics.functions import utc


def merge_into_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_seconds`` apart.

    An interval has ``started`` and ``ended`` timestamps, which are equal for a single event, and
    ``sum_columns``, which are summed per run. The output has the same columns, so existing runs
    can be merged incrementally with new events.

    Intervals that start in the same ``max_gap_seconds`` time bucket always belong to the same run.
    Pre-aggregating them before the shuffle leaves one row per bucket to sort, even for hot keys.
    """
    agg_exprs = [
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    buckets = intervals.groupBy(*keys, utc.time_bucket("started", max_gap_seconds)).agg(
        *agg_exprs
    )
    window = Window.partitionBy(*keys).orderBy("started")
    max_previous_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = utc.seconds_between(max_previous_end, "started")
    return (
        buckets.withColumn("_paused", gap_seconds > max_gap_seconds)
        .withColumn("_run", count_if("_paused").over(window))
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
