"""Plain Parquet tables that a stream appends to or updates per batch, exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from playlytics.functions import utc
from playlytics.sources.folders import TableFolder
from playlytics.sources.literals import empty_dataframe
from playlytics.streaming.runner import LiveJob, Pace, append_parquet, for_each_batch
from playlytics.topics import DAY_COLUMNS


class LiveTable(ABC):
    """A copy-on-write table at ``root/data``. Each batch rewrites only the affected partitions.

    This suits small daily aggregates. For tables with a row per account, use ``DeltaTable``.

    Updated partitions are written to ``root/pending`` first and then published. If the stream
    stops in between, the replayed batch republishes the same rows instead of being merged into a
    partially updated table.

    Args:
        spark: The Spark session used for reads and writes.
        root: A dedicated directory for the table and its streaming checkpoint. The two must stay
            in sync, so use a new directory to start over.
        schema: The schema exposed to readers.
        partitions: The partition columns, as non-null expressions over the columns in ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partitions: Mapping[str, Column],
    ):
        self.spark = spark
        self.root = root
        self._schema = schema
        self._partitions = dict(partitions)
        stored_schema = (
            empty_dataframe(spark, schema).withColumns(self._partitions).schema
        )
        self._data = TableFolder(spark, f"{root}/data", stored_schema, list(partitions))
        self._pending = TableFolder(spark, f"{root}/pending", stored_schema)

    @abstractmethod
    def merge(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the affected partitions' rows after merging ``changes`` into ``existing``."""

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._data.read().select(*self._schema.names)

    def follow(self, stream: DataFrame, pace: Pace) -> LiveJob:
        """Start a streaming query that merges each batch of ``stream`` into the table."""
        query = for_each_batch(stream, self.apply, f"{self.root}/checkpoints", pace)
        return LiveJob(query, self.read)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch into the table. Replaying the latest batch is idempotent."""
        if batch_id == 0:
            # Write directly: the first batch is often a large backlog, and no data is at risk yet.
            empty_df = empty_dataframe(self.spark, self._schema)
            self._data.overwrite(self._partitioned(self.merge(empty_df, batch)))
            return
        batch.persist()
        try:
            self._revise(batch, batch_id)
        finally:
            batch.unpersist()

    def _revise(self, changes: DataFrame, batch_id: int) -> None:
        affected = changes.agg(*map(collect_set, self._partitions.values())).first()
        conditions = (
            col(name).isin(values) for name, values in zip(self._partitions, affected)
        )
        partition_filter = reduce(and_, conditions)
        batch_marker = self._pending.location / f"_batch_{batch_id}"
        if not batch_marker.exists():
            existing = (
                self._data.read().filter(partition_filter).select(*self._schema.names)
            )
            self._pending.overwrite(self._partitioned(self.merge(existing, changes)))
            batch_marker.touch()
        self._data.replace_partitions(self._pending.read())

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(self._partitions)


def append_by_day(rows: DataFrame, root: str, time_column: str, pace: Pace) -> LiveJob:
    """Append a stream to ``root/data``, partitioned like staging by the day of ``time_column``."""
    output_df = rows.withColumns(utc.calendar_parts(time_column))
    folder = TableFolder(
        rows.sparkSession, f"{root}/data", output_df.schema, DAY_COLUMNS
    )
    query = append_parquet(output_df, folder, f"{root}/checkpoints", pace)
    return LiveJob(query, lambda: folder.read().drop(*DAY_COLUMNS))
