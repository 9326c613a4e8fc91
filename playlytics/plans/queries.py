"""Load queries that run against a scratch warehouse and read back the data they wrote."""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct

from playlytics.functions import utc
from playlytics.marts.views import VIEWS
from playlytics.operators.combine import union_topics, union_all
from playlytics.plans.catalog import publish, reopen, unpublish
from playlytics.plans.flow import run_flow
from playlytics.plans.load import Loader, backlog
from playlytics.plans.migration import migrate
from playlytics.session import checkpoint, run_concurrently, scratch_folder
from playlytics.sources.dataset import Dataset
from playlytics.sources.literals import literal_rows
from playlytics.sources.stage import Stage
from playlytics.sources.warehouse import Warehouse
from playlytics.streaming.ingest import start_ingest
from playlytics.streaming.runner import DRAIN
from playlytics.topics import (
    AUTH,
    EVENT_DATE,
    LISTENS,
    PAGE_VIEWS,
    STAGED_DATE,
    TOPICS,
    Topic,
)

_RUN_LOG_SCHEMA = (
    "run_no int, topic string, load_date date, mark_before date, loaded boolean, "
    "rows_added bigint, table_rows bigint"
)


def create_core_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three warehouse tables, restore their history and summarise it by day."""
    warehouse = _restore_scratch_warehouse(Dataset(spark, data_dir), TOPICS)
    return (
        _keys_and_times(lambda topic: spark.table(warehouse.table(topic).name))
        .groupBy("table_name", EVENT_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count("sk").alias("keyed_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark (latest loaded date) of each warehouse table."""
    return union_topics(Dataset(spark, data_dir).high_water_mark)


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged day can still be loaded, given its table's high-water mark."""
    dataset = Dataset(spark, data_dir)
    return union_topics(
        lambda topic: backlog(dataset.staged(topic), dataset.high_water_mark(topic))
    )


def load_listens_day(
    spark: SparkSession, data_dir: str, day: str = "29.02.2024"
) -> DataFrame:
    """Load one staged day of listens and return the rows that were added."""
    return _added_by_load(Dataset(spark, data_dir), LISTENS, day)


def load_page_views_day(
    spark: SparkSession, data_dir: str, day: str = "29.02.2024"
) -> DataFrame:
    """Load one staged day of page views and return the rows that were added."""
    return _added_by_load(Dataset(spark, data_dir), PAGE_VIEWS, day)


def load_auth_day(
    spark: SparkSession, data_dir: str, day: str = "29.02.2024"
) -> DataFrame:
    """Load one staged day of login attempts and return the rows that were added."""
    return _added_by_load(Dataset(spark, data_dir), AUTH, day)


def load_all_topics_daily(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[str] = ("2024-03-01", "2024-03-01", "2024-03-03", "2024-03-02"),
) -> DataFrame:
    """Run the daily job for each of ``run_dates`` in order and return a per-topic run log."""
    dataset = Dataset(spark, data_dir)
    warehouse = _restore_scratch_warehouse(dataset, TOPICS)
    loader = Loader(dataset.staged, warehouse)
    run_log = []
    for run_no, run_date in enumerate(run_dates, start=1):
        results = loader.load_previous_day(dt.date.fromisoformat(run_date))
        counts = run_concurrently(
            spark, lambda topic: warehouse.table(topic).read().count(), TOPICS
        )
        run_log += [
            (run_no, *astuple(result), count) for result, count in zip(results, counts)
        ]
    return literal_rows(spark, run_log, _RUN_LOG_SCHEMA)


def load_day_all_fields(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = ("01.03.2024", "01.03.2024"),
) -> DataFrame:
    """Attempt to load each of ``days`` into a new page-view table that includes all fields."""
    warehouse = Warehouse.scratch(spark, all_fields=True)
    loader = Loader(Dataset(spark, data_dir).staged, warehouse)
    for day in days:
        loader.load_day(PAGE_VIEWS, day)
    return warehouse.table(PAGE_VIEWS).read().drop(EVENT_DATE, STAGED_DATE)


def load_catch_up(
    spark: SparkSession, data_dir: str, through: dt.date = dt.date(2024, 3, 29)
) -> DataFrame:
    """Backfill missing listens and return daily totals for the whole table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _restore_scratch_warehouse(dataset, [LISTENS])
    Loader(dataset.staged, warehouse).catch_up(LISTENS, through)
    return (
        warehouse.table(LISTENS)
        .read()
        .groupBy(utc.date("event_ts").alias(EVENT_DATE))
        .agg(
            F.count("*").alias("row_count"),
            _total("listen_duration").alias("listen_seconds"),
            _total("song_duration").alias("song_seconds"),
        )
    )


def load_late_rows_reload(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = dt.date(2024, 2, 29),
    through: dt.date = dt.date(2024, 3, 29),
) -> DataFrame:
    """Load staged listens, ingest late-arriving messages and reload the affected days."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def get_daily_totals(suffix: str) -> DataFrame:
        by_day = (
            warehouse.table(LISTENS).read().groupBy(col(STAGED_DATE).alias(EVENT_DATE))
        )
        listen_seconds = _total("listen_duration").alias(f"seconds_{suffix}")
        return by_day.agg(F.count("*").alias(f"rows_{suffix}"), listen_seconds)

    Loader(dataset.staged, warehouse).catch_up(LISTENS, through, since)
    before_df = checkpoint(get_daily_totals("before"))

    stage = Stage(spark, scratch_folder(spark, "stage"), archive=False)
    late_df = start_ingest(dataset.replay, stage, LISTENS, DRAIN).result()
    loader = Loader(lambda topic: dataset.staged(topic).unionByName(late_df), warehouse)
    is_reloaded = col(EVENT_DATE).isin(loader.reload_late_days(LISTENS, since, through))

    comparison_df = (
        get_daily_totals("after").join(before_df, EVENT_DATE, "left").fillna(0)
    )
    return comparison_df.withColumn("reloaded", is_reloaded).select(
        EVENT_DATE,
        "reloaded",
        "rows_before",
        "rows_after",
        "seconds_before",
        "seconds_after",
    )


def topics_to_marts(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = dt.date(2024, 3, 30),
    through: dt.date = dt.date(2024, 4, 5),
) -> DataFrame:
    """Stage raw listen messages, load them into the warehouse and return the top songs mart."""
    source = Dataset(spark, data_dir).replay
    stage = Stage(spark, scratch_folder(spark, "stage"), archive=False)
    warehouse = Warehouse.scratch(spark)
    marts = run_flow(
        source, stage, warehouse, since, through, [LISTENS], warehouse.database
    )
    return spark.table(marts["v_top_songs"])


def warehouse_migration(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "orc",
    day: str = "29.02.2024",
) -> DataFrame:
    """Migrate the warehouse to ``file_format``, load a day into it and summarise by date."""
    dataset = Dataset(spark, data_dir)
    target = Warehouse.scratch(spark, file_format=file_format)
    migrate(_restore_scratch_warehouse(dataset, TOPICS), target)
    publish(target, f"{target.database}_marts")

    def aggregate_by_date(*measures: Column) -> DataFrame:
        df = _keys_and_times(lambda topic: target.table(topic).read())
        return df.groupBy(struct("table_name", EVENT_DATE).alias("date")).agg(*measures)

    migrated_df = checkpoint(aggregate_by_date(F.count("*").alias("copied_rows")))
    run_concurrently(
        spark, lambda topic: Loader(dataset.staged, target).load_day(topic, day), TOPICS
    )
    loaded_df = aggregate_by_date(
        F.count("*").alias("row_count"),
        count_distinct("sk").alias("distinct_keys"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        migrated_df.join(loaded_df, "date", "right")
        .fillna(0)
        .select("date.*", "*")
        .drop("date")
    )


def warehouse_reopen(
    spark: SparkSession, data_dir: str, day: str = "29.02.2024"
) -> DataFrame:
    """Create, load and query a warehouse in three jobs that share only its root directory."""
    dataset = Dataset(spark, data_dir)
    warehouse = _restore_scratch_warehouse(dataset, TOPICS)
    unpublish(warehouse, publish(warehouse, f"{warehouse.database}_marts"))

    catalog_names = reopen(spark, warehouse.root)
    reopened = Warehouse.open(spark, warehouse.root)
    Loader(dataset.staged, reopened).load_day(LISTENS, day)
    unpublish(reopened, catalog_names)

    def get_daily_totals(object_name: str, qualified_name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {qualified_name}")
        is_view = object_name in VIEWS
        return df.groupBy(
            lit(object_name).alias("object_name"),
            lit("view" if is_view else "table").alias("kind"),
            col("t_date" if is_view else EVENT_DATE).alias("t_date"),
        ).agg((F.sum(df.columns[-1]) if is_view else F.count("*")).alias("total"))

    return union_all(
        get_daily_totals(*item) for item in reopen(spark, warehouse.root).items()
    )


def _keys_and_times(table: Callable[[Topic], DataFrame]) -> DataFrame:
    def select_columns(topic: Topic) -> DataFrame:
        return table(topic).select(EVENT_DATE, "sk", col(topic.time_column).alias("ts"))

    return union_topics(select_columns, label="table_name")


def _restore_scratch_warehouse(dataset: Dataset, topics: Sequence[Topic]) -> Warehouse:
    """Create a scratch warehouse seeded with the dataset's core tables for ``topics``."""
    warehouse = Warehouse.scratch(dataset.spark)
    run_concurrently(
        dataset.spark,
        lambda topic: warehouse.table(topic).create_or_replace(dataset.core(topic)),
        topics,
    )
    return warehouse


def _added_by_load(dataset: Dataset, topic: Topic, day: str) -> DataFrame:
    warehouse = _restore_scratch_warehouse(dataset, [topic])
    result = Loader(dataset.staged, warehouse).load_day(topic, day)
    day_df = (
        warehouse.table(topic).read_day(result.load_date).drop(EVENT_DATE, STAGED_DATE)
    )
    return day_df if result.loaded else day_df.limit(0)


def _total(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
