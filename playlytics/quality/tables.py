"""Data quality checks for the stage and the warehouse, neither of which enforces constraints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.operators.combine import union_all
from playlytics.topics import DAY_COLUMNS, EVENT_DATE


def stage_completeness(staged_df: DataFrame) -> DataFrame:
    """Count null and empty values per staged day and field to detect fields lost in decoding."""
    fields = [field for field in staged_df.schema if field.name not in DAY_COLUMNS]
    return (
        staged_df.groupBy(*DAY_COLUMNS)
        .agg(array(*map(_completeness, fields)).alias("fields"))
        .select(*DAY_COLUMNS, inline("fields"))
    )


def listen_audit(listens: DataFrame) -> DataFrame:
    """Count null or duplicate keys, duplicate events and invalid durations per day of listens."""
    listens = listens.withColumnRenamed(EVENT_DATE, "t_date")
    row_count = col("count")
    played = col("listen_duration")
    length = col("song_duration")

    def row_count_if(condition: Column) -> Column:
        return when(condition, row_count).otherwise(0)

    event_counts = listens.groupBy(*listens.drop("sk").columns).count()
    event_violations = event_counts.select(
        "t_date",
        row_count.alias("row_count"),
        (row_count - 1).alias("surplus_events"),
        row_count_if(length.isNull() | (length <= 0)).alias("bad_song_duration"),
        row_count_if(played.isNull() | (played < 0) | (played > length)).alias(
            "bad_listen_duration"
        ),
        row_count_if(isnull("username")).alias("anonymous"),
    )
    # Pre-aggregate so that each key's window partition has at most one row per day.
    key_counts = listens.groupBy("sk", "t_date").count()
    rows_per_key = F.sum(row_count).over(Window.partitionBy("sk"))
    key_violations = key_counts.select(
        "t_date",
        row_count_if(isnull("sk")).alias("null_keys"),
        row_count_if(all_not_null("sk") & (rows_per_key > 1)).alias("repeated_keys"),
    )
    metric_cols = ["row_count", "null_keys", "repeated_keys", "surplus_events"]
    metric_cols += ["bad_song_duration", "bad_listen_duration", "anonymous"]
    violations = union_all([event_violations, key_violations])
    return violations.groupBy("t_date").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def play_reconciliation(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Count the plays per day that were staged as a listen, a ``Play`` page view, or both."""
    key_cols = ["sessionId", "itemInSession"]
    play_views = page_views.filter(col("page") == "Play")
    play_events = listens.select(
        *key_cols, "ts", lit(True).alias("is_listen")
    ).unionByName(play_views.select(*key_cols, "ts", lit(False).alias("is_listen")))
    has_listen = col("heard")
    has_page_view = col("viewed")
    return (
        play_events.filter(all_not_null(*key_cols, "ts"))
        .groupBy(*key_cols)
        .agg(
            utc.date(F.min("ts")).alias("t_date"),
            bool_or("is_listen").alias("heard"),
            bool_or(~col("is_listen")).alias("viewed"),
        )
        .groupBy("t_date")
        .agg(
            count_if(has_listen & has_page_view).alias("matched"),
            count_if(~has_page_view).alias("listen_only"),
            count_if(~has_listen).alias("page_view_only"),
            (count_if(has_listen & has_page_view) / count("*")).alias("match_rate"),
        )
    )


def _completeness(field: StructField) -> Column:
    is_empty = (
        f"`{field.name}` = ''" if isinstance(field.dataType, StringType) else "false"
    )
    return expr(
        f"struct('{field.name}' AS field, count(*) AS row_count, "
        f"count(*) - count(`{field.name}`) AS null_count, count_if({is_empty}) AS empty_count)"
    )
