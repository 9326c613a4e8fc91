"""Star schema for dashboards: a listen fact table with song, place and account dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    md5,
    nullifzero,
    size,
    struct,
    to_json,
    when,
)

from playlytics.analytics.audience import level_history
from playlytics.analytics.catalog import song_catalog
from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.operators.combine import union_all
from playlytics.operators.skew import join_per_key
from playlytics.session import run_concurrently
from playlytics.sources.folders import save_table
from playlytics.topics import EVENT_DATE

UNKNOWN = "unknown"
"""Surrogate key of each dimension's unknown member, used for unmatched facts."""

_SONG = ["artist", "song"]
_PLACE = ["state", "city", "zip"]
_PERIOD = ["userId", "version"]
_SLOT_SECONDS = 10 * utc.MINUTE


def build_star(
    listens: DataFrame, page_views: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Rebuild the ``song``, ``place``, ``account`` and ``listen`` tables under ``root``.

    Every staged listen becomes one fact, linked to its account's subscription level at event time.
    Surrogate keys are hashes of the natural keys, so they are stable across runs and facts can
    derive their song and place keys without joining on those skewed columns.
    """
    spark = listens.sparkSession
    has_place = coalesce(*_PLACE).isNotNull()
    song_key = _key(_SONG, all_not_null(*_SONG))
    place_key = _key(_PLACE, has_place)
    account_key = _key(_PERIOD, all_not_null("version"))
    places = listens.select(*_PLACE).filter(has_place).distinct()
    dimensions = {
        "song": song_catalog(listens).withColumn("song_key", song_key),
        "place": places.withColumn("place_key", place_key),
        "account": level_history(page_views).withColumn("account_key", account_key),
    }

    def write_dimension(name: str) -> DataFrame:
        unknown_member = spark.range(1).select(lit(UNKNOWN).alias(f"{name}_key"))
        return save_table(
            union_all([unknown_member, dimensions[name]]), f"{root}/{name}"
        ).read()

    tables = dict(zip(dimensions, run_concurrently(spark, write_dimension, dimensions)))
    keyed = listens.withColumns({"song_key": song_key, "place_key": place_key})
    facts = _with_account_version(
        keyed, tables["account"].filter(all_not_null("version"))
    ).select(
        "ts",
        "sessionId",
        "itemInSession",
        "song_key",
        account_key.alias("account_key"),
        "place_key",
        utc.date("ts").alias(EVENT_DATE),
    )
    return tables | {"listen": save_table(facts, f"{root}/listen", [EVENT_DATE]).read()}


def _key(natural_key: Sequence[str], is_known: Column) -> Column:
    return when(is_known, md5(to_json(struct(*natural_key)))).otherwise(UNKNOWN)


def _with_account_version(listens: DataFrame, account_history: DataFrame) -> DataFrame:
    """Add the account ``version`` valid at event time (as-of join), or null if there is none.

    Validity periods are contiguous, so the version equals the number of periods started so far.
    This count is precomputed per ten-minute bucket. Each listen is compared only with the start
    times in its own bucket, which avoids joining it to every period of a shared account.
    """
    join_keys = ["userId", "slot"]
    bucketed = listens.withColumn("slot", utc.time_bucket("ts", _SLOT_SECONDS))
    starts = account_history.select(
        "userId",
        utc.time_bucket("valid_from", _SLOT_SECONDS).alias("slot"),
        "valid_from",
    )
    timeline = union_all(
        [
            bucketed.select(*join_keys).filter(all_not_null(*join_keys)).distinct(),
            starts,
        ]
    )
    buckets = timeline.groupBy(*join_keys).agg(
        collect_list("valid_from").alias("starts")
    )
    running_count = F.sum(size("starts")).over(
        Window.partitionBy("userId").orderBy("slot")
    )
    joined = join_per_key(
        bucketed, buckets.withColumn("begun", running_count), join_keys, "left"
    )
    version = col("begun") - size(F.filter("starts", lambda start: start > col("ts")))
    return joined.withColumn("version", nullifzero(version).cast("int"))
