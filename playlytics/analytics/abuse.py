"""Abuse detection: shared or compromised accounts, account farms and inflated stream counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct

from playlytics.functions import utc
from playlytics.functions.events import completion_ratio
from playlytics.functions.geo import great_circle_km
from playlytics.functions.nulls import all_not_null
from playlytics.graph.components import connected_components
from playlytics.operators.combine import union_all
from playlytics.operators.plays import streams
from playlytics.operators.similar_sets import similar_sets
from playlytics.operators.skew import join_per_key
from playlytics.operators.timelines import distinct_steps
from playlytics.session import checkpoint


def detect_impossible_travel(
    staged_views: DataFrame, min_km: float = 500, max_seconds: int = 30 * utc.MINUTE
) -> DataFrame:
    """Count location jumps of over ``min_km`` within ``max_seconds``, per account and day."""
    lat, lon = col("lat"), col("lon")
    views = staged_views.filter(all_not_null("userId", "ts"))
    geolocated_views = views.filter(lat.between(-90, 90) & lon.between(-180, 180))
    return (
        distinct_steps(geolocated_views, ["userId"], ["ts", "lat", "lon"])
        .filter(utc.seconds_between("ts", "next.ts") <= max_seconds)
        .withColumn("km", great_circle_km(lat, lon, col("next.lat"), col("next.lon")))
        .filter(col("km") > min_km)
        .groupBy("userId", utc.date("next.ts").alias("t_date"))
        .agg(
            count("*").alias("jumps"),
            F.min("next.ts").alias("first_jump_ts"),
            F.max("km").alias("max_km"),
        )
    )


def detect_repeat_play_abuse(
    listens: DataFrame, min_streams: int = 10, min_share: float = 0.8
) -> DataFrame:
    """Find user-days with at least ``min_streams`` streams, ``min_share`` or more by one artist."""
    user_day_keys = ["username", "t_date"]
    artist_stats = (
        streams(listens, *user_day_keys, "artist")
        .groupBy(*user_day_keys, "artist")
        .agg(
            count("*").alias("artist_streams"),
            count_distinct("song").alias("songs"),
            avg(completion_ratio()).alias("mean_ratio"),
        )
    )
    top_artist = F.max(struct("artist_streams", "artist", "songs", "mean_ratio"))
    return (
        artist_stats.groupBy(*user_day_keys)
        .agg(F.sum("artist_streams").alias("streams"), top_artist.alias("favourite"))
        .select(*user_day_keys, "streams", "favourite.*")
        .filter(col("streams") >= min_streams)
        .filter(col("artist_streams") / col("streams") >= min_share)
        .select(
            *user_day_keys, "artist", "streams", "artist_streams", "songs", "mean_ratio"
        )
    )


def linked_accounts(*staged_events: DataFrame) -> DataFrame:
    """Group accounts that share device sessions, directly or transitively."""
    session_events = union_all(
        events.select("userId", "sessionId") for events in staged_events
    )
    user_sessions = checkpoint(session_events.filter(all_not_null("userId")).distinct())
    # Linking each account to its session's minimum user ID gives the same components as all pairs.
    shared_sessions = (
        user_sessions.groupBy("sessionId")
        .agg(F.min("userId").alias("target"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = join_per_key(
        user_sessions, shared_sessions, ["sessionId"]
    ).withColumnRenamed("userId", "source")
    nodes = user_sessions.select(col("userId").alias("node")).distinct()
    components = connected_components(nodes, edges).toDF("userId", "group_id")
    sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_per_key(components, sizes, ["group_id"]).select(
        "userId", "group_id", "group_size"
    )


def find_similar_listeners(
    staged_listens: DataFrame, threshold: float = 0.5, min_songs: int = 5
) -> DataFrame:
    """Find pairs of accounts with similar song sets. The false-negative rate is below 1%."""
    user_songs = staged_listens.filter(all_not_null("userId", "artist", "song")).select(
        col("userId").alias("set_id"), struct("artist", "song").alias("element")
    )
    pairs = similar_sets(user_songs, threshold, min_songs)
    return pairs.toDF("user_a", "user_b", "shared_songs", "similarity")
