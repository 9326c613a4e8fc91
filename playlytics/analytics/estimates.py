"""Approximate metrics from fixed-size sketches, for data too large to count exactly on each run."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_json,
    trunc,
    when,
    xxhash64,
)

from playlytics.functions.nulls import all_not_null
from playlytics.operators.plays import streams
from playlytics.topics import EVENT_DATE

SKETCH_LOG_SIZE = 14
"""Distinct-count sketches keep 2**14 registers or hashes, for a standard error below 1%."""

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.0005

# A frequent-items sketch that tracks k items has a maximum error of about 3 / k of the total.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 24
_MERGE_BRANCHES = 1024


def daily_users(listens: DataFrame) -> DataFrame:
    """Build the users mart with HyperLogLog distinct counts, shuffling sketches, not usernames."""
    return listens.groupBy(
        col(EVENT_DATE).alias("t_date"),
        col("user_gender").alias("gender"),
        col("user_type").alias("type"),
    ).agg(
        count("*").alias("listens"),
        hll_sketch_estimate(_listener_sketch()).alias("amount"),
    )


def artist_day_sketches(listens: DataFrame) -> DataFrame:
    """Return the listen count and a mergeable HLL sketch of listeners per day and artist."""
    return (
        listens.filter(all_not_null(EVENT_DATE, "artist", "username"))
        .groupBy(col(EVENT_DATE).alias("t_date"), "artist")
        .agg(count("*").alias("listens"), _listener_sketch().alias("listeners"))
    )


def artist_reach(day_sketches: DataFrame) -> DataFrame:
    """Estimate weekly and monthly listeners per artist by merging :func:`artist_day_sketches`."""
    periods = (
        struct(lit(unit).alias("period"), trunc("t_date", unit).alias("period_start"))
        for unit in ("week", "month")
    )
    return (
        day_sketches.select("*", inline(array(*periods)))
        .groupBy("period", "period_start", "artist")
        .agg(
            F.sum("listens").alias("listens"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("listeners"),
        )
    )


def listen_quantiles(listens: DataFrame) -> DataFrame:
    """Estimate listen duration quantiles per day and account type, without interpolation."""
    accuracy = round(1 / QUANTILE_RANK_ERROR)
    quantiles = percentile_approx("listen_duration", list(QUANTILES.values()), accuracy)
    return (
        listens.filter(col("listen_duration") >= 0)
        .groupBy(col(EVENT_DATE).alias("t_date"), col("user_type").alias("type"))
        .agg(
            count("*").alias("listens"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitter_songs(listens: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every song with at least ``share`` of all streams, and none below ``share / 2``.

    Runs in a single pass and shuffles one sketch per task. Sketches are merged in two levels, so
    no single task receives them all. The error in ``streams`` is at most ``share / 8`` of the
    total stream count.
    """
    max_tracked = lit(math.ceil(_TRACKED_ITEMS_PER_HEAVY_HITTER / share))
    sketch = call_function(
        "approx_top_k_accumulate", to_json(array("artist", "song")), max_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / share))
    )
    song_key = from_json("item", "array<string>")
    return (
        streams(listens, "artist", "song")
        .withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("branch")
        .agg(sketch.alias("sketch"), count("*").alias("streams"))
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("streams").alias("total_streams"))
        .withColumn("hits", top_k)
        .select(inline("hits"), "total_streams")
        .filter(col("count") >= 0.75 * share * col("total_streams"))
        .select(
            song_key[0].alias("artist"),
            song_key[1].alias("song"),
            col("count").alias("streams"),
            "total_streams",
        )
    )


def audience_overlap(listens: DataFrame, top_n: int = 50) -> DataFrame:
    """Estimate combined and shared listeners for each pair of the ``top_n`` most played artists."""
    plays = listens.filter(all_not_null("artist", "username"))
    top_artists = (
        plays.groupBy("artist").count().orderBy(desc("count"), "artist").limit(top_n)
    )
    sketches = (
        plays.join(broadcast(top_artists), "artist", "left_semi")
        .groupBy("artist")
        .agg(theta_sketch_agg(_listener_hash(), SKETCH_LOG_SIZE).alias("audience"))
    )
    remaining_sketches = F.slice("all", col("index") + 2, top_n)
    combined = theta_sketch_estimate(
        theta_union("a.audience", "b.audience", SKETCH_LOG_SIZE)
    )
    shared = theta_sketch_estimate(theta_intersection("a.audience", "b.audience"))
    return (
        sketches.agg(
            sort_array(collect_list(struct("artist", "audience"))).alias("all")
        )
        .select("all", posexplode("all").alias("index", "a"))
        .select("a", explode(remaining_sketches).alias("b"))
        .select(
            col("a.artist").alias("artist_a"),
            col("b.artist").alias("artist_b"),
            combined.alias("combined_listeners"),
            least(shared, combined).alias("shared_listeners"),
        )
    )


def _listener_hash() -> Column:
    """Hash non-null usernames, because sketches ignore empty strings."""
    return when(all_not_null("username"), xxhash64("username"))


def _listener_sketch() -> Column:
    return hll_sketch_agg(_listener_hash(), SKETCH_LOG_SIZE)
