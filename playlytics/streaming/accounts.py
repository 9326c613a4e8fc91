"""Account-level live tables: visits, latest profiles and artist discoveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.functions.ordering import first_by
from playlytics.operators.runs import merge_into_runs
from playlytics.operators.skew import join_per_key
from playlytics.sources.folders import TableFolder
from playlytics.sources.literals import empty_dataframe
from playlytics.streaming.delta_table import DeltaTable
from playlytics.streaming.events import timed_events
from playlytics.streaming.runner import LiveJob, Pace
from playlytics.topics import LISTENS, PAGE_VIEWS

VISIT_IDLE_SECONDS = 30 * utc.MINUTE

PROFILE_FIELDS = ("level", "state", "city", "firstName", "lastName", "gender")


def start_user_visits(messages: DataFrame, root: str, pace: Pace = Pace()) -> LiveJob:
    """Sessionize each account's page views into visits with a 30-minute inactivity gap.

    Open visits are stored too, and a late-arriving view extends or merges adjacent visits.
    """
    views = timed_events(messages, PAGE_VIEWS, ["userId", "ts", "page"]).filter(
        all_not_null("userId")
    )
    single_view_visits = views.select(
        "userId",
        col("ts").alias("started"),
        col("ts").alias("ended"),
        lit(1).cast("long").alias("page_views"),
        col("page").eqNullSafe("Play").cast("long").alias("plays"),
    )
    visits = Visits(messages.sparkSession, root)
    return visits.follow(single_view_visits, pace.without_horizon())


def start_user_profiles(
    messages: DataFrame, staged_views: DataFrame, root: str, pace: Pace = Pace()
) -> LiveJob:
    """Maintain each account's latest profile, seeded from ``staged_views`` and upserted per batch.

    Updates are ordered by event time, so a late-arriving older view never overwrites a newer one.
    """
    fields = ["userId", "ts", *PROFILE_FIELDS]
    updates = _single_view_profiles(timed_events(messages, PAGE_VIEWS, fields))
    profiles = Profiles(messages.sparkSession, root)
    profiles.seed(_single_view_profiles(staged_views))
    return profiles.follow(updates, pace.without_horizon())


def start_artist_discoveries(
    messages: DataFrame, history: DataFrame, root: str, pace: Pace = Pace()
) -> LiveJob:
    """Track the artists each account plays that are absent from its staged listens in ``history``.

    The history is snapshotted on the first run. Its distinct (account, artist) pairs are loaded
    into the state store with the first batch, so later batches use key lookups instead of scans.
    A pair with a null artist represents the account itself.
    """
    spark = messages.sparkSession
    fields = ["userId", "artist", "ts"]
    pace = pace.without_horizon()
    artist_and_account = explode(array("artist", lit(None))).alias("artist")
    known = history.filter(all_not_null("userId")).select("userId", artist_and_account)
    snapshot = TableFolder(spark, f"{root}/known", known.schema)
    if not (commit_marker := snapshot.location / "_complete").exists():
        snapshot.overwrite(known.distinct())
        commit_marker.touch()
    listens = timed_events(messages, LISTENS, fields).filter(all_not_null(*fields))
    pairs = (
        listens.select("userId", artist_and_account, "ts")
        .unionByName(
            spark.readStream.schema(known.schema).parquet(snapshot.location.path), True
        )
        .groupBy("userId", "artist")
        .agg(
            F.min("ts").alias("first_ts"),
            count("ts").alias("listens"),
            bool_and(all_not_null("ts")).alias("is_new"),
        )
    )
    return Discoveries(spark, root).follow(pairs.filter("is_new").drop("is_new"), pace)


class Visits(DeltaTable):
    """The visits table. Visits from different batches within the inactivity gap merge on read."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "userId long, started timestamp, ended timestamp, page_views long, plays long"
        super().__init__(spark, root, StructType.fromDDL(schema), _merge_visits)


class Profiles(DeltaTable):
    """The profiles table. Each view is a profile row, so an upsert is a single aggregation."""

    def __init__(self, spark: SparkSession, root: str):
        schema = _single_view_profiles(
            empty_dataframe(spark, PAGE_VIEWS.event_schema)
        ).schema
        super().__init__(spark, root, schema, _merge_profiles)


class Discoveries(DeltaTable):
    """The discoveries table. Each batch contains running totals for its new pairs and accounts."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "userId long, artist string, first_ts timestamp, listens long, new_account boolean"
        super().__init__(spark, root, StructType.fromDDL(schema), _latest_totals)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accounts = batch.filter(isnull("artist")).selectExpr(
                "userId", "true AS new_account"
            )
            pairs = join_per_key(
                batch.filter(all_not_null("artist")), accounts, ["userId"], "left"
            )
            super().apply(pairs.fillna({"new_account": False}), batch_id)
        finally:
            batch.unpersist()


def _latest_totals(discoveries: DataFrame) -> DataFrame:
    return discoveries.groupBy("userId", "artist").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("listens").alias("listens"),
        bool_or("new_account").alias("new_account"),
    )


def _merge_visits(visits: DataFrame) -> DataFrame:
    return merge_into_runs(
        visits, ["userId"], VISIT_IDLE_SECONDS, ["page_views", "plays"]
    )


def _single_view_profiles(views: DataFrame) -> DataFrame:
    return views.filter(all_not_null("userId", "ts")).select(
        "userId",
        col("ts").alias("first_seen"),
        col("ts").alias("last_seen"),
        lit(1).cast("long").alias("page_views"),
        *PROFILE_FIELDS,
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return (
        profiles.withColumn("age", -unix_micros("last_seen"))
        .groupBy("userId")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("page_views").alias("page_views"),
            first_by(struct(*PROFILE_FIELDS), ["age", *PROFILE_FIELDS]).alias("latest"),
        )
        .select("userId", "first_seen", "last_seen", "page_views", "latest.*")
    )
