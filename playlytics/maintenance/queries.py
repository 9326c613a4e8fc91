"""Maintenance jobs over a dataset. Each writes to a scratch directory and reads the result back."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, length, lit

from playlytics.maintenance.compaction import (
    DEFAULT_TARGET_BYTES,
    compact,
    restore_stage,
)
from playlytics.maintenance.deduplicate import write_deduplicated_listens
from playlytics.maintenance.erasure import erase_closed_accounts
from playlytics.maintenance.quarantine import quarantine
from playlytics.operators.combine import union_topics, union_all
from playlytics.plans.load import Loader
from playlytics.session import run_concurrently, scratch_folder
from playlytics.sources.dataset import Dataset
from playlytics.sources.stage import Stage
from playlytics.sources.warehouse import Warehouse
from playlytics.streaming.ingest import ingest
from playlytics.streaming.runner import DRAIN
from playlytics.topics import (
    DAY_COLUMNS,
    EVENT_DATE,
    LISTENS,
    PAGE_VIEWS,
    TOPICS,
    Topic,
)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages without a valid event time and return them with the rejection reason."""
    rejected = quarantine(
        Dataset(spark, data_dir).messages, scratch_folder(spark, "quarantine")
    )
    value_bytes = length("value").cast("long").alias("value_bytes")
    return rejected.read().select(
        "topic", "msg_offset", "broker_ts", "reason", value_bytes
    )


def stage_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES
) -> DataFrame:
    """Write a compacted copy of the staged page views and return statistics per daily partition."""
    staged = Dataset(spark, data_dir).staged(PAGE_VIEWS, with_origin=True)
    compacted = compact(staged, scratch_folder(spark, "compacted"), target_bytes)
    return (
        compacted.read()
        .withColumn("opens_file", col("_metadata.row_index") == 0)
        .groupBy(*DAY_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("sessionId").alias("sessions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if("opens_file").alias("files"),
        )
    )


def stage_deduplicate_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the staged listens without redeliveries or retries, and return its rows."""
    staged = Dataset(spark, data_dir).staged(LISTENS)
    deduplicated = write_deduplicated_listens(
        staged, scratch_folder(spark, "deduplicated")
    ).read()
    return deduplicated.select(
        "sessionId",
        "itemInSession",
        "ts",
        "userId",
        "artist",
        "song",
        "duration",
        "copies",
    )


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from a copy of the stage and count deleted rows per topic and day."""
    dataset = Dataset(spark, data_dir)
    stage = _compacted_copy(dataset)
    erase_closed_accounts(stage)

    def union_before_and_after(topic: Topic) -> DataFrame:
        before = dataset.staged(topic).select(*DAY_COLUMNS, lit(True).alias("before"))
        after = stage.read(topic).select(*DAY_COLUMNS, lit(True).alias("after"))
        return union_all([before, after])

    return (
        union_topics(union_before_and_after)
        .groupBy("topic", *DAY_COLUMNS)
        .agg(
            count("before").alias("rows_before"),
            (count("before") - count("after")).alias("rows_erased"),
            count("after").alias("rows_after"),
        )
    )


def stage_upkeep_to_core(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = dt.date(2024, 2, 29),
    through: dt.date = dt.date(2024, 4, 5),
) -> DataFrame:
    """Compact a stage, erase, ingest and erase again, then load the warehouse and report by date."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stage = _compacted_copy(dataset)
    erase_closed_accounts(stage)
    ingest(dataset.replay, stage, pace=DRAIN)
    erase_closed_accounts(stage)
    loader = Loader(stage.read, warehouse, stage.days)
    run_concurrently(
        spark, lambda topic: loader.catch_up(topic, through, since), TOPICS
    )

    def aggregate_by_date(topic: Topic) -> DataFrame:
        by_date = warehouse.table(topic).read().groupBy(EVENT_DATE)
        time_column = topic.time_column
        time_bounds = F.min(time_column).alias("first_ts"), F.max(time_column).alias(
            "last_ts"
        )
        return by_date.agg(count("*").alias("row_count"), *time_bounds)

    return union_topics(aggregate_by_date)


def _compacted_copy(dataset: Dataset) -> Stage:
    """Create a scratch stage containing a compacted copy of the dataset's staged events."""
    stage = Stage(dataset.spark, scratch_folder(dataset.spark, "stage"), archive=False)

    def restore_topic(topic: Topic) -> None:
        restore_stage(stage, topic, dataset.staged(topic, with_origin=True))

    run_concurrently(dataset.spark, restore_topic, TOPICS)
    return stage
