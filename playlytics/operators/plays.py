"""Filters that select the warehouse listens counted as plays or streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playlytics.functions.events import STREAM_RATIO_THRESHOLD, is_qualified
from playlytics.functions.nulls import all_not_null
from playlytics.topics import EVENT_DATE


def qualified_plays(
    listens: DataFrame, ratio: float = STREAM_RATIO_THRESHOLD
) -> DataFrame:
    """Return listens covering strictly more than ``ratio`` of a known, non-zero song duration."""
    return listens.filter(is_qualified(ratio))


def measured_plays(listens: DataFrame) -> DataFrame:
    """Return listens with a non-null listen duration and a positive song duration."""
    return listens.filter(all_not_null("listen_duration") & (col("song_duration") > 0))


def streams(listens: DataFrame, *required_columns: str) -> DataFrame:
    """Return listens that the marts count as streams, with the event date renamed to ``t_date``.

    Rows with a null in any of ``required_columns`` are dropped.
    """
    qualified = qualified_plays(listens).withColumnRenamed(EVENT_DATE, "t_date")
    return qualified.filter(all_not_null("sk", *required_columns))
