"""Erase the staged events of closed accounts, which contain PII (names and locations)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, concat_ws, lit

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.operators.skew import fits_broadcast
from playlytics.session import run_concurrently
from playlytics.sources.folders import TableFolder
from playlytics.sources.stage import VERSION, Stage
from playlytics.topics import PAGE_VIEWS, TOPICS

CLOSING_PAGE = "Close Account"


def erase_closed_accounts(stage: Stage) -> None:
    """Delete all events, across topics, of accounts that ever viewed the account closure page.

    The account IDs are first added to a suppression list, which all stage readers use to filter out
    their events, including late arrivals. The events are then deleted from every affected compacted
    partition. Streaming output files are left untouched until they expire. An interrupted run is
    safe to retry.
    """
    closed_ids = _register_closed_accounts(stage)
    can_broadcast = fits_broadcast(closed_ids.count())
    tables = [stage.versions(topic) for topic in TOPICS]
    run_concurrently(
        stage.spark, lambda table: _erase(table, closed_ids, can_broadcast), tables
    )


def _register_closed_accounts(stage: Stage) -> DataFrame:
    registry = stage.closed_accounts()
    closures = stage.read(PAGE_VIEWS).filter(col("page") == CLOSING_PAGE)
    registry.append(
        closures.filter(all_not_null("userId"))
        .select("userId")
        .subtract(registry.read())
    )
    return registry.read()


def _erase(table: TableFolder, closed_ids: DataFrame, broadcast: bool) -> None:
    closed_ids = F.broadcast(closed_ids) if broadcast else closed_ids
    events = table.read()
    is_closed = all_not_null("is_closed")
    partition_key = concat_ws("/", VERSION, utc.staged_day_key())
    affected_partitions = (
        events.join(closed_ids.withColumn("is_closed", lit(True)), "userId", "left")
        .groupBy(*table.partition_by)
        .agg(
            bool_or(is_closed).alias("loses_any"),
            bool_and(is_closed).alias("loses_all"),
        )
        .filter("loses_any")
        .withColumn("name", partition_key)
        .collect()
    )
    if affected_partitions:
        affected_events = events.filter(
            partition_key.isin([row.name for row in affected_partitions])
        )
        retained_events = affected_events.join(closed_ids, "userId", "left_anti")
        emptied_partitions = [row for row in affected_partitions if row.loses_all]
        # A broadcast join avoids a shuffle, so events stay in the task that read their partition.
        table.replace_partitions(
            retained_events, emptied_partitions, rebalance=not broadcast
        )
