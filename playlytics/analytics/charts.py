"""Top-N charts. Streams are aggregated before ranking, so popular songs do not cause data skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    lag,
    lit,
    trunc,
    unix_date,
    when,
)

from playlytics.functions.events import state_code
from playlytics.operators.plays import streams
from playlytics.operators.ranking import top_n_per_group

TREND_DAYS = 7


def top_artists_per_day(listens: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's ``n`` most streamed artists with their share of that day's streams."""
    counts = _count_streams(streams(listens, "t_date"), "t_date", "artist")
    order = [desc("streams"), asc_nulls_last("artist")]
    share = col("streams") / col("day_streams")
    return (
        top_n_per_group(counts, ["t_date"], order, n)
        .join(_sum_streams(counts, "day_streams", "t_date"), "t_date")
        .select("t_date", "position", "artist", "streams", share.alias("share"))
    )


def weekly_song_chart(listens: DataFrame, n: int = 40) -> DataFrame:
    """Return each week's top ``n`` songs with prior-week position and cumulative weeks on chart."""
    stream_events = streams(listens, "t_date", "artist", "song")
    weekly_streams = stream_events.withColumn("week_start", trunc("t_date", "week"))
    counts = _count_streams(weekly_streams, "week_start", "artist", "song")
    chart = top_n_per_group(
        counts, ["week_start"], [desc("streams"), "artist", "song"], n
    )
    song_window = Window.partitionBy("artist", "song").orderBy("week_start")
    charted_last_week = lag("week_start").over(song_window) == date_sub("week_start", 7)
    return chart.select(
        "week_start",
        "position",
        "artist",
        "song",
        "streams",
        when(charted_last_week, lag("position").over(song_window)).alias(
            "previous_position"
        ),
        count("*").over(song_window).alias("weeks_on_chart"),
    )


def top_songs_per_state(listens: DataFrame, n: int = 5) -> DataFrame:
    """Return each state's top ``n`` songs. ``lift`` is in-state share divided by overall share."""
    counts = _count_streams(
        streams(listens, "state", "artist", "song"), "state", "artist", "song"
    )
    state_share = col("streams") / col("state_streams")
    overall_share = col("song_streams") / counts.agg(F.sum("streams")).scalar()
    return (
        top_n_per_group(counts, ["state"], [desc("streams"), "artist", "song"], n)
        .join(_sum_streams(counts, "state_streams", "state"), "state")
        .join(
            _sum_streams(counts, "song_streams", "artist", "song"), ["artist", "song"]
        )
        .withColumns({"state_code": state_code(), "lift": state_share / overall_share})
        .select("state_code", "position", "artist", "song", "streams", "lift")
    )


def trending_artists(listens: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` artists by lift over their prior week's mean daily streams.

    Add-one smoothing of the mean keeps a new artist's first play from producing an extreme lift.
    The first week of data is excluded because it has no complete baseline.
    """
    counts = _count_streams(streams(listens, "t_date", "artist"), "t_date", "artist")
    artist_window = Window.partitionBy("artist").orderBy(
        unix_date("t_date")
    )  # One row per day.
    prior_streams = F.sum("streams").over(artist_window.rangeBetween(-TREND_DAYS, -1))
    first_day = counts.agg(F.min("t_date")).scalar()
    trends = (
        counts.withColumn("prior_streams", coalesce(prior_streams, lit(0)))
        .withColumn(
            "lift", TREND_DAYS * col("streams") / (col("prior_streams") + TREND_DAYS)
        )
        .filter(datediff("t_date", first_day) >= TREND_DAYS)
    )
    chart = top_n_per_group(
        trends, ["t_date"], [desc("lift"), desc("streams"), "artist"], n
    )
    return chart.select(
        "t_date", "position", "artist", "streams", "prior_streams", "lift"
    )


def _count_streams(stream_events: DataFrame, *keys: str) -> DataFrame:
    return stream_events.groupBy(*keys).agg(count("*").alias("streams"))


def _sum_streams(counts: DataFrame, output_col: str, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("streams").alias(output_col))
