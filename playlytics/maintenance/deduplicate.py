"""Deduplicate redelivered and retried listens in the stage so they are not loaded twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, struct

from playlytics.functions.nulls import all_not_null
from playlytics.functions.ordering import first_by
from playlytics.operators.skew import apply_by_key
from playlytics.sources.folders import TableFolder, save_table
from playlytics.topics import DAY_COLUMNS

_DEDUP_KEYS = ("sessionId", "itemInSession")
_DEDUP_ORDER = ("ts", "userId", "artist", "song", "duration")


def deduplicate_listens(staged: DataFrame) -> DataFrame:
    """Keep the earliest row per ``(sessionId, itemInSession)``, with the row count in ``copies``.

    Rows with a null in either key column cannot be matched and are all kept.
    """
    has_key = all_not_null(*_DEDUP_KEYS)
    deduplicated = apply_by_key(
        staged.filter(has_key), _DEDUP_KEYS, _keep_earliest_per_key
    )
    return deduplicated.unionByName(
        staged.filter(~has_key).withColumn("copies", lit(1))
    )


def write_deduplicated_listens(staged: DataFrame, path: str) -> TableFolder:
    """Write the result of :func:`deduplicate_listens` to ``path``, partitioned like the stage."""
    return save_table(deduplicate_listens(staged), path, DAY_COLUMNS)


def _keep_earliest_per_key(listens: DataFrame) -> DataFrame:
    earliest_row = first_by(struct(*listens.columns), _DEDUP_ORDER).alias("kept")
    grouped = listens.groupBy(*_DEDUP_KEYS).agg(
        earliest_row, count("*").alias("copies")
    )
    return grouped.select("kept.*", "copies")
