"""Materialized mart of streams and listeners per day and artist, refreshed incrementally by day."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from playlytics.functions import utc
from playlytics.operators.plays import streams
from playlytics.sources.folders import TableFolder
from playlytics.topics import EVENT_DATE

_MART_SCHEMA = (
    "t_date date, artist string, streams bigint, listeners bigint, refreshed boolean"
)


class ArtistDayMart:
    """The mart stored at ``path``. ``refreshed`` flags days recomputed since the last build."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = TableFolder(
            spark, path, StructType.fromDDL(_MART_SCHEMA), ["t_date"]
        )

    def read(self) -> DataFrame:
        """Read the materialized mart."""
        return self._folder.read()

    def build(self, listens: DataFrame) -> None:
        """Fully rebuild the mart from the warehouse table ``listens``."""
        self._folder.overwrite(_aggregate_artist_days(listens, refreshed=False))

    def refresh(self, listens: DataFrame, arrived: DataFrame) -> None:
        """Recompute only the daily partitions that have new rows in ``arrived``.

        Distinct listener counts are not additive, so those days are recomputed from ``listens``,
        which must already include the new rows.
        """
        days = [
            day for (day,) in arrived.select(EVENT_DATE).dropna().distinct().collect()
        ]
        if not days:
            return
        # The date filter prunes partitions; the time range skips data in an unpartitioned table.
        end_ts = dt.datetime.combine(max(days), dt.time.max, dt.UTC)
        in_range = col("event_ts").between(utc.midnight(min(days)), end_ts)
        affected_listens = listens.filter(col(EVENT_DATE).isin(days) & in_range)
        self._folder.replace_partitions(
            _aggregate_artist_days(affected_listens, refreshed=True)
        )


def _aggregate_artist_days(listens: DataFrame, refreshed: bool) -> DataFrame:
    return (
        streams(listens, "t_date")
        .groupBy("t_date", "artist")
        .agg(count("*").alias("streams"), count_distinct("username").alias("listeners"))
        .withColumn("refreshed", lit(refreshed))
    )
