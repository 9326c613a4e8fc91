"""Forecast next week's hourly streams per state.

Most (state, hour) pairs are too sparse to forecast individually. The forecast is instead the
product of three factors that can each be estimated reliably: the service-wide volume for that
weekday, the state's share of it, and the state's hour-of-day seasonality.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    median,
    sequence,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from playlytics.functions import utc
from playlytics.functions.events import state_code
from playlytics.operators.plays import streams
from playlytics.session import checkpoint

FORECAST_HOURS = 7 * 24

# Weight, in streams, of the prior that shrinks a state's seasonality towards the overall profile.
_SEASONALITY_PRIOR_STREAMS = 1000


def forecast_hourly_streams(listens: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the ``forecast`` and actual ``streams`` per state for the 168 hours from ``cutoff``.

    Only streams before the cutoff are used for training, and states without any are omitted.
    """
    hourly_counts = checkpoint(
        streams(listens, "event_ts", "state")
        .groupBy(
            state_code().alias("state_code"),
            utc.hour_start("event_ts").alias("hour_start"),
        )
        .agg(count("*").alias("streams"))
    )
    history = hourly_counts.filter(col("hour_start") < utc.midnight(cutoff))
    hour = utc.hour_of_day("hour_start")
    weekday = F.weekday(utc.date("hour_start"))
    by_hour = array(
        *(F.sum(when(hour == h, col("streams")).otherwise(0)) for h in range(24))
    )
    seasonality_aggs = [F.sum("streams").alias("total"), by_hour.alias("by_hour")]
    overall = history.agg(struct(*seasonality_aggs)).scalar()

    prior = (
        _SEASONALITY_PRIOR_STREAMS * col("overall.by_hour")[hour] / col("overall.total")
    )
    hour_share = (col("by_hour")[hour] + prior) / (
        col("total") + _SEASONALITY_PRIOR_STREAMS
    )
    state_share = col("total") / col("overall.total")
    day_volume = lit(_weekday_volumes(history))[weekday]
    first_hour = utc.time_bucket(utc.midnight(cutoff), utc.HOUR)
    return (
        history.groupBy("state_code")
        .agg(*seasonality_aggs)
        .withColumn("overall", overall)
        .withColumn(
            "slot", explode(sequence(first_hour, first_hour + FORECAST_HOURS - 1))
        )
        .withColumn("hour_start", timestamp_seconds(col("slot") * utc.HOUR))
        .join(hourly_counts, ["state_code", "hour_start"], "left")
        .select(
            "state_code",
            "hour_start",
            zeroifnull("streams").alias("streams"),
            (day_volume * state_share * hour_share).alias("forecast"),
        )
    )


def _weekday_volumes(history: DataFrame) -> list[float]:
    """Return median daily streams for Monday to Sunday, imputing missing medians with the mean."""
    daily = history.groupBy(utc.date("hour_start").alias("day")).agg(
        F.sum("streams").alias("streams")
    )
    volumes = dict(daily.groupBy(F.weekday("day")).agg(median("streams")).collect())
    fallback = sum(volumes.values()) / max(len(volumes), 1)
    return [volumes.get(weekday, fallback) for weekday in range(7)]
