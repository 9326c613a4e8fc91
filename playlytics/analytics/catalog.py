"""Song and artist metrics derived from listening activity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    trunc,
)

from playlytics.functions.events import completion_ratio, is_qualified
from playlytics.functions.nulls import all_not_null
from playlytics.operators.itemsets import frequent_itemsets
from playlytics.operators.pairs import both_ways, cooccurrences
from playlytics.operators.plays import measured_plays, streams
from playlytics.operators.ranking import top_n_per_group
from playlytics.operators.sessions import VIEW_ORDER, session_artists
from playlytics.operators.skew import join_per_key
from playlytics.operators.timelines import distinct_steps


def song_catalog(staged_listens: DataFrame) -> DataFrame:
    """Return one row per song with its duration, listen and listener counts, first and last play.

    Clients report inconsistent durations, so the most frequent positive, finite value is used.
    Ties are broken by the shortest duration.
    """
    song_keys = ["artist", "song"]
    listens = staged_listens.filter(all_not_null(*song_keys))
    duration = col("duration")
    modal_durations = (
        listens.filter((duration > 0) & (duration < float("inf")))
        .groupBy(*song_keys, "duration")
        .count()
        .groupBy(*song_keys)
        .agg(min_by(duration, struct(-col("count"), duration)).alias("duration"))
    )
    song_stats = listens.groupBy(*song_keys).agg(
        count("*").alias("listens"),
        count_distinct("userId").alias("listeners"),
        F.min("ts").alias("first_heard"),
        F.max("ts").alias("last_heard"),
    )
    return song_stats.join(modal_durations, song_keys, "left").select(
        *song_keys, "duration", "listens", "listeners", "first_heard", "last_heard"
    )


def song_skip_rates(listens: DataFrame) -> DataFrame:
    """Compute each song's skip rate (plays too short to count as streams) and mean completion."""
    completion = least(greatest(completion_ratio(), lit(0.0)), lit(1.0))
    skips = count_if(~is_qualified())
    return (
        measured_plays(listens)
        .filter(all_not_null("artist", "song"))
        .groupBy("artist", "song")
        .agg(
            count("*").alias("listens"),
            skips.alias("skips"),
            (skips / count("*")).alias("skip_rate"),
            avg(completion).alias("mean_completion"),
        )
    )


def song_like_rates(staged_views: DataFrame) -> DataFrame:
    """Compute like rates per song. Likes carry no song, so each maps to the play just before it."""
    views = staged_views.filter(all_not_null("sessionId", "ts", "page"))
    likes = count_if(col("next.page") == "Like")
    return (
        distinct_steps(views, ["sessionId"], [*VIEW_ORDER, "artist", "song"])
        .filter((col("page") == "Play") & all_not_null("artist", "song"))
        .groupBy("artist", "song")
        .agg(count("*").alias("plays"), likes.alias("likes"))
        .withColumn("like_rate", col("likes") / col("plays"))
    )


def artist_stream_shares(listens: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid streams under two common royalty models.

    ``pooled_share`` (pro rata) weights every stream equally. ``user_share`` (user-centric) weights
    every subscriber equally and splits their fee among the artists they streamed.
    """
    user_month_keys = ["month_start", "username"]
    counts = (
        streams(listens, "t_date", "artist", "username")
        .filter(col("user_type") == "paid")
        .groupBy(trunc("t_date", "month").alias("month_start"), "username", "artist")
        .count()
    )
    user_totals = counts.groupBy(*user_month_keys).agg(
        F.sum("count").alias("user_streams")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("user_streams").alias("month_streams"), count("*").alias("subscribers")
    )
    artist_totals = (
        join_per_key(counts, user_totals, user_month_keys)
        .groupBy("month_start", "artist")
        .agg(
            F.sum("count").alias("streams"),
            F.sum(col("count") / col("user_streams")).alias("fees"),
        )
    )
    return join_per_key(artist_totals, monthly_totals, ["month_start"]).select(
        "month_start",
        "artist",
        "streams",
        (col("streams") / col("month_streams")).alias("pooled_share"),
        (col("fees") / col("subscribers")).alias("user_share"),
    )


def artist_colistening(
    staged_listens: DataFrame, n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's top ``n`` related artists by Jaccard similarity of their sessions."""
    session_items = session_artists(staged_listens)
    pairs = cooccurrences(session_items, min_shared)
    session_counts = session_items.groupBy("item").count()
    for side in "ab":
        pairs = join_per_key(
            pairs,
            session_counts.toDF(f"item_{side}", f"reach_{side}"),
            [f"item_{side}"],
        )
    shared = col("shared")
    scored = pairs.select(
        "item_a",
        "item_b",
        shared.alias("shared_sessions"),
        (shared / (col("reach_a") + col("reach_b") - shared)).alias("similarity"),
    )
    order = [desc("similarity"), desc("shared_sessions"), "related_artist"]
    nearest = top_n_per_group(
        both_ways(scored, "artist", "related_artist"), ["artist"], order, n
    )
    return nearest.select(
        "artist", "position", "related_artist", "shared_sessions", "similarity"
    )


def frequent_artist_sets(
    staged_listens: DataFrame,
    min_sessions: int = 3,
    min_support: Fraction = Fraction(1, 500),
    max_size: int = 4,
) -> DataFrame:
    """Mine sessions for frequent itemsets of two or more artists, for use as playlist seeds."""
    itemsets = frequent_itemsets(
        session_artists(staged_listens), min_sessions, min_support, max_size
    )
    return itemsets.filter(size("items") > 1).select(
        col("items").alias("artists"),
        size("items").alias("set_size"),
        col("baskets").alias("sessions"),
        "support",
    )
