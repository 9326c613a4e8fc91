"""Mart queries over a dataset's warehouse listens."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playlytics.marts import views
from playlytics.marts.artist_days import ArtistDayMart
from playlytics.marts.star import build_star
from playlytics.operators import plays
from playlytics.operators.combine import union_all
from playlytics.session import scratch_folder
from playlytics.sources.dataset import Dataset
from playlytics.topics import EVENT_DATE, LISTENS, PAGE_VIEWS


def qualified_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listens that count as streams: those covering more than 30% of a song."""
    return plays.qualified_plays(Dataset(spark, data_dir).core(LISTENS)).drop(
        EVENT_DATE
    )


def mart_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listeners per day, gender and account type."""
    return views.users(Dataset(spark, data_dir).core(LISTENS))


def mart_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streams per day and song."""
    return views.top_songs(Dataset(spark, data_dir).core(LISTENS))


def mart_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (day, artist) pairs by stream count."""
    return views.top_artists(Dataset(spark, data_dir).core(LISTENS))


def mart_state_activeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streams per day and state."""
    return views.state_activeness(Dataset(spark, data_dir).core(LISTENS))


def mart_streams_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streams per day and hour."""
    return views.streams_by_hour(Dataset(spark, data_dir).core(LISTENS))


def publish_mart_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts as temporary views and return their daily totals for reconciliation."""
    Dataset(spark, data_dir).core(LISTENS).createOrReplaceTempView(LISTENS.name)
    view_names = views.publish_views(spark, LISTENS.name, database=None)
    counts = union_all(
        spark.sql(
            f"SELECT '{view}' AS view_name, t_date, {spark.table(name).columns[-1]} AS counted "
            f"FROM {name}"
        )
        for view, name in view_names.items()
    )
    return counts.groupBy("view_name", "t_date").agg(
        count("*").alias("view_rows"), F.sum("counted").alias("total")
    )


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    built_at: dt.datetime = dt.datetime(2024, 2, 21, 12, tzinfo=dt.UTC),
) -> DataFrame:
    """Build the artist mart as of ``built_at``, then incrementally refresh it with later events."""
    listens = Dataset(spark, data_dir).core(LISTENS)
    mart = ArtistDayMart(spark, scratch_folder(spark, "artist-days"))
    mart.build(listens.filter(col("event_ts") < built_at))
    mart.refresh(listens, arrived=listens.filter(col("event_ts") >= built_at))
    return mart.read()


def listen_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the listen facts joined to their three dimensions."""
    dataset = Dataset(spark, data_dir)
    star = build_star(
        dataset.staged(LISTENS),
        dataset.staged(PAGE_VIEWS),
        scratch_folder(spark, "star"),
    )
    facts = denormalized = star.pop("listen").drop(EVENT_DATE)
    for name, dimension in star.items():
        denormalized = denormalized.join(dimension, f"{name}_key")
    attributes = "artist song duration userId version level state city zip".split()
    return denormalized.select(*facts.columns, *attributes)
