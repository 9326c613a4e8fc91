"""Activity metrics by location and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    least,
    lit,
    map_from_entries,
    median,
    min_by,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from playlytics.functions import utc
from playlytics.functions.events import is_stream, state_code
from playlytics.operators.combine import union_all
from playlytics.operators.plays import streams
from playlytics.operators.timelines import SlicedTimelines
from playlytics.topics import EVENT_DATE

ANOMALY_MAD_THRESHOLD = 5


def daily_overview(
    listens: DataFrame, page_views: DataFrame, logins: DataFrame
) -> DataFrame:
    """Count listens, streams, page views, login attempts and active users per day and state."""
    keys = [EVENT_DATE, "state"]
    flag = lit(True)
    stream_flag = is_stream().alias("streams")
    events = union_all(
        [
            listens.select(*keys, "username", flag.alias("listens"), stream_flag),
            page_views.select(*keys, "username", flag.alias("page_views")),
            logins.select(*keys, flag.alias("login_attempts")),
        ]
    )
    metrics = ["listens", "streams", "page_views", "login_attempts"]
    return events.groupBy(
        col(EVENT_DATE).alias("t_date"), state_code().alias("state_code")
    ).agg(
        *(count_if(metric).alias(metric) for metric in metrics),
        count_distinct("username").alias("active_users"),
    )


def streams_geo_rollup(listens: DataFrame) -> DataFrame:
    """Roll up streams, exact distinct listeners and listening time by day, state and city.

    ``grain`` distinguishes subtotal rows from groups whose state or city is null in the data.
    """
    dimensions = ["t_date", "state_code", "city"]
    # Pre-aggregate to one row per listener, because the rollup expands each input row into four.
    listener_totals = (
        streams(listens)
        .withColumn("state_code", state_code())
        .groupBy(*dimensions, "username")
        .agg(
            count("*").alias("streams"),
            F.sum("listen_duration").alias("listen_seconds"),
        )
    )
    grain = (
        when(grouping("t_date") == 1, "all")
        .when(grouping("state_code") == 1, "day")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        listener_totals.rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("streams").alias("streams"),
            count_distinct("username").alias("listeners"),
            F.sum("listen_seconds").alias("listen_seconds"),
        )
        .select("grain", *dimensions, "streams", "listeners", "listen_seconds")
    )


def hourly_stream_anomalies(listens: DataFrame) -> DataFrame:
    """Flag hourly stream counts that are anomalous for that hour of day.

    Covers every hour of each active day, including hours with no streams. Uses the median and the
    median absolute deviation (MAD), which are robust to outliers such as outages.
    """
    hourly_counts = (
        streams(listens, "t_date")
        .groupBy("t_date", utc.hour_of_day("event_ts").alias("t_hour"))
        .count()
        .groupBy("t_date")
        .agg(map_from_entries(collect_list(struct("t_hour", "count"))).alias("by_hour"))
        .withColumn("t_hour", explode(sequence(lit(0), lit(23))))
        .withColumn("streams", coalesce(try_element_at("by_hour", "t_hour"), lit(0)))
        .drop("by_hour")
    )
    hour_window = Window.partitionBy(
        "t_hour"
    )  # Each partition has only one row per day.
    deviation = F.abs(col("streams") - col("typical"))
    return (
        hourly_counts.withColumn("typical", median("streams").over(hour_window))
        .withColumn("spread", median(deviation).over(hour_window))
        .withColumn(
            "is_anomaly",
            deviation > ANOMALY_MAD_THRESHOLD * greatest("spread", lit(1.0)),
        )
    )


def peak_concurrent_listens(listens: DataFrame) -> DataFrame:
    """Return each hour's peak number of concurrent listens and when it was first reached.

    Concurrency is a running sum of +1 at each listen's start and -1 at its end. The sum is
    partitioned by minute to avoid processing the whole history in a single task.
    """
    start = col("event_ts")
    # Cap corrupt durations to avoid timestamp overflow. A capped end still follows every start.
    duration = least("listen_duration", lit(2 * utc.MAX_EPOCH_MILLIS // 1000))
    end = timestamp_micros(unix_micros(start) + duration * utc.MICROS_PER_SECOND)
    boundary_counts = (
        listens.filter(start.isNotNull() & (col("listen_duration") > 0))
        .select(posexplode(array(start, end)).alias("is_end", "ts"))
        .groupBy("ts")
        .agg(F.sum(1 - col("is_end")).alias("started"), F.sum("is_end").alias("ended"))
    )
    return (
        SlicedTimelines(keys=[])
        .with_running_sum(
            boundary_counts, "in_progress", col("started") - col("ended"), "ts"
        )
        .filter(col("started") > 0)
        .groupBy(utc.hour_start("ts").alias("hour_start"))
        .agg(
            F.sum("started").alias("started"),
            F.max("in_progress").alias("peak"),
            min_by("ts", struct(-col("in_progress"), "ts")).alias("peak_ts"),
        )
    )
