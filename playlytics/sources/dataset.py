"""Read access to the raw, stage and warehouse layers under a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.sources.broker import (
    MESSAGE_SCHEMA,
    MessageSource,
    replay_messages,
    with_known_partition,
)
from playlytics.sources.files import Location
from playlytics.sources.literals import literal_rows
from playlytics.sources.stage import Stage
from playlytics.sources.warehouse import Warehouse, high_water_mark
from playlytics.topics import EVENT_DATE, STAGED_DATE, TOPICS, Topic

STAGE_FOLDER = "stage"
WAREHOUSE_FOLDER = "warehouse"

_REPLAY_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class Dataset:
    """A read-only dataset with one Parquet table (a file or a folder) per layer and topic.

    The tables are named ``topic_listens.parquet``, ``stage_page_views.parquet``,
    ``core_auth.parquet`` and so on. If one is missing, reads fall back to the ``stage`` and
    ``warehouse`` folders of a running deployment, so queries work on both snapshots and live data.
    For a deployment, raw messages are read from its ingest archive.
    """

    spark: SparkSession
    folder: str

    def messages(self, topic: Topic) -> DataFrame:
        """Read the archived raw messages of ``topic``."""
        if self._is_deployed("topic", topic, STAGE_FOLDER):
            return self._stage.messages(topic)
        df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self._snapshot("topic", topic)
        )
        return with_known_partition(df)

    def replay(self, topic: Topic) -> DataFrame:
        """Stream the archived raw messages of ``topic`` in micro-batches sized to the cluster."""
        if self._is_deployed("topic", topic, STAGE_FOLDER):
            path = self._stage.data_path(topic)
        elif self._exists(self._snapshot("topic", topic)):
            # The file source rejects a path to a single file, but accepts a glob that matches one.
            path = f"{self.folder}/{{topic_{topic.short_name}.parquet}}"
        else:
            raise FileNotFoundError(self._snapshot("topic", topic))
        batch_bytes = (
            _REPLAY_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        stream_df = replay_messages(self.spark, path, maxBytesPerTrigger=batch_bytes)
        return stream_df.filter(all_not_null("broker_ts"))

    def source_for(self, root: str) -> MessageSource:
        """Return :meth:`replay` as the source for deployment ``root``, rejecting self-ingestion."""
        is_same_root = (
            Location(self.spark, root).uri == Location(self.spark, self.folder).uri
        )
        if is_same_root and any(
            self._is_deployed("topic", t, STAGE_FOLDER) for t in TOPICS
        ):
            raise ValueError(f"{root} cannot ingest its own archive")
        return self.replay

    def staged(self, topic: Topic, with_origin: bool = False) -> DataFrame:
        """Read the staged events of ``topic``. ``with_origin`` adds source file ``_metadata``."""
        if self._is_deployed("stage", topic, STAGE_FOLDER):
            snapshot = self._stage.snapshot(topic)
            return snapshot.events_with_origin() if with_origin else snapshot.events()
        events = self.spark.read.schema(topic.stage_schema).parquet(
            self._snapshot("stage", topic)
        )
        return events.select("*", "_metadata") if with_origin else events

    def core(self, topic: Topic) -> DataFrame:
        """Read the warehouse rows of ``topic``, including the event date partition column."""
        if self._is_deployed("core", topic, WAREHOUSE_FOLDER):
            return self._warehouse.table(topic).read().drop(STAGED_DATE)
        df = self.spark.read.schema(topic.core_schema).parquet(
            self._snapshot("core", topic)
        )
        return df.withColumn(EVENT_DATE, utc.date(topic.time_column))

    def high_water_mark(self, topic: Topic) -> DataFrame:
        """Return one row with ``max_date``. Only snapshots, being unpartitioned, need a scan."""
        if self._is_deployed("core", topic, WAREHOUSE_FOLDER):
            max_date = self._warehouse.table(topic).high_water_mark()
            return literal_rows(self.spark, [[max_date]], "max_date date")
        return high_water_mark(self.core(topic), topic.time_column)

    @property
    def _stage(self) -> Stage:
        return Stage(self.spark, f"{self.folder}/{STAGE_FOLDER}")

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse.open(self.spark, f"{self.folder}/{WAREHOUSE_FOLDER}")

    def _is_deployed(self, layer: str, topic: Topic, folder: str) -> bool:
        has_snapshot = self._exists(self._snapshot(layer, topic))
        return not has_snapshot and self._exists(f"{self.folder}/{folder}")

    def _snapshot(self, layer: str, topic: Topic) -> str:
        return f"{self.folder}/{layer}_{topic.short_name}.parquet"

    def _exists(self, path: str) -> bool:
        return Location(self.spark, path).exists()
