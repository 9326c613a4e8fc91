"""Staging layer: decoded events as Parquet, one directory per topic, partitioned by event day."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from playlytics.sources.broker import MESSAGE_SCHEMA
from playlytics.sources.files import Location
from playlytics.sources.folders import NULL_PARTITION, STREAM_LOG, TableFolder
from playlytics.sources.literals import literal_rows, empty_dataframe
from playlytics.sources.manifest import Manifest
from playlytics.topics import DAY_COLUMNS, Topic

StagedSource = Callable[[Topic], DataFrame]
"""A callable that reads a topic's staged events, such as :meth:`Stage.read`."""

VERSION = "version"
"""The top-level partition column of the compacted data."""

_DAY_FOLDERS = "/".join(f"{name}=*" for name in DAY_COLUMNS)
_FILES = StructType().add("file", "string")


@dataclass(frozen=True)
class Stage:
    """The staged events stored under ``root``.

    Ingestion appends to ``TOPIC/data`` and is its only writer. Maintenance jobs write new versions
    of whole day partitions to ``TOPIC/compacted``. Reads return each day's latest version plus the
    streaming files that it does not cover, excluding events from closed accounts.

    Attributes:
        spark: The Spark session used for reads and writes.
        root: The root directory of the staging layer.
        retention: Retention period of the file sink's metadata log, such as ``"30d"``. Readers use
            this log to find files. If storage expires old files, set this no longer than the
            storage TTL so that their log entries expire too.
        archive: Whether to store each raw message in extra columns alongside its event. Both are
            then committed atomically, and reading one never scans the other.
    """

    spark: SparkSession
    root: str
    retention: str | None = None
    archive: bool = True

    def data_path(self, topic: Topic) -> str:
        """Return the ingestion output path for ``topic``."""
        return f"{self.root}/{topic.name}/data"

    def checkpoint_path(self, topic: Topic) -> str:
        """Return the ingestion checkpoint path for ``topic``."""
        return f"{self.root}/{topic.name}/checkpoints"

    def holds(self, topic: Topic) -> bool:
        """Return whether ``topic`` has ever been staged here."""
        return Location(self.spark, f"{self.root}/{topic.name}").exists()

    def add_fields(self, topic: Topic, fields: str) -> None:
        """Add fields, such as ``"appBuild int"``, to the schema used when ingestion next starts.

        The new fields are null for previously staged events until those are backfilled.
        """
        added = (
            self.declared(topic)
            .with_fields(fields)
            .event_schema[len(topic.event_schema) :]
        )
        self.manifest(topic).update(fields=added.toDDL())

    def declared(self, topic: Topic) -> Topic:
        """Return ``topic`` extended with the fields recorded in its manifest."""
        fields = self.manifest(topic).read().get("fields")
        return topic.with_fields(fields) if fields else topic

    def folder(self, topic: Topic) -> TableFolder:
        """Return the table that ingestion appends to."""
        schema = self.declared(topic).stage_schema
        return TableFolder(self.spark, self.data_path(topic), schema, DAY_COLUMNS)

    def versions(self, topic: Topic) -> TableFolder:
        """Return the table of compacted day partitions, including superseded versions."""
        schema = StructType(list(self.declared(topic).stage_schema)).add(
            VERSION, "string"
        )
        path = f"{self.root}/{topic.name}/compacted"
        return TableFolder(self.spark, path, schema, [VERSION, *DAY_COLUMNS])

    def closed_accounts(self) -> TableFolder:
        """Return the table of closed accounts, whose events are excluded from reads."""
        schema = StructType().add("userId", "long")
        return TableFolder(self.spark, f"{self.root}/closed_accounts", schema)

    def read(self, topic: Topic) -> DataFrame:
        """Return each committed event of ``topic`` exactly once."""
        return self.snapshot(topic).events()

    def days(self, topic: Topic) -> DataFrame:
        """Return ``year``, ``month`` and ``day`` from each non-null partition path of ``topic``.

        A listed day may have no readable events if all are uncommitted, expired or erased.
        """
        ingested = self.folder(topic).location.find(_DAY_FOLDERS)
        compacted = self.manifest(topic).read().get("days", {})
        paths = (path for path in {*ingested, *compacted} if NULL_PARTITION not in path)
        days = (
            [int(part.partition("=")[2]) for part in path.split("/")] for path in paths
        )
        return literal_rows(
            self.spark, days, ", ".join(f"{name} int" for name in DAY_COLUMNS)
        )

    def messages(self, topic: Topic) -> DataFrame:
        """Return the archived raw messages of ``topic``."""
        return (
            _archive_table(self.folder(topic))
            .read()
            .filter(col("broker_ts").isNotNull())
        )

    def snapshot(self, topic: Topic) -> "StageSnapshot":
        """Return a point-in-time snapshot of ``topic``.

        Raises if the topic was never staged, so a wrong root is not mistaken for an empty dataset.
        """
        if not self.holds(topic):
            raise FileNotFoundError(
                f"nothing was ever staged in {self.data_path(topic)}"
            )
        return StageSnapshot(self, topic)

    def manifest(self, topic: Topic) -> Manifest:
        """Return the manifest of the topic's added fields and current version per compacted day."""
        return Manifest(Location(self.spark, f"{self.root}/{topic.name}/manifest"))


class StageSnapshot:
    """A topic's compacted partitions and uncompacted files, isolated from concurrent ingestion.

    Only one job at a time may replace day partitions.
    """

    def __init__(self, stage: Stage, topic: Topic):
        self._stage = stage
        self._manifest = stage.manifest(topic)
        self._stream = stage.folder(topic)
        self._versions = stage.versions(topic)
        state = self._manifest.read()
        self._days: dict[str, str] = state.get("days", {})
        self._latest: str | None = state.get("latest")
        self._log_files = _current_log_files(self._stream.location / STREAM_LOG)

    def events(self) -> DataFrame:
        """Return each event in the snapshot exactly once."""
        if self._latest is None:
            return self.of_open_accounts(self._stream.read())
        return self.events_with_origin().drop("_metadata")

    def events_with_origin(self) -> DataFrame:
        """Return each event exactly once, with its source file in ``_metadata``.

        Spark reads the sink's metadata log and only uncompacted files are listed, so with regular
        compaction, query planning time does not grow with the number of past batches.
        """
        new_files = self._logged().join(
            self._covered(self._latest).read(), "file", "left_anti"
        )
        recent = self._stream.read_paths(
            [file for (file,) in new_files.collect()], with_origin=True
        )
        current = {f"{VERSION}={version}/{day}" for day, version in self._days.items()}
        unexpired = self._versions.location.find(f"{VERSION}=*/{_DAY_FOLDERS}")
        folders = [folder for folder in unexpired if folder in current]
        compacted = self._versions.read_paths(folders, with_origin=True).drop(VERSION)
        return self.of_open_accounts(recent.union(compacted))

    def messages(self) -> DataFrame:
        """Return the archived raw messages."""
        archive = _archive_table(self._stream).read_paths(
            [file for (file,) in self._logged().collect()]
        )
        return archive.filter(col("broker_ts").isNotNull())

    def of_open_accounts(self, events: DataFrame) -> DataFrame:
        """Filter out events from closed accounts."""
        closed_accounts = self._stage.closed_accounts()
        if not closed_accounts.location.exists():
            return events
        return events.join(closed_accounts.read(), "userId", "left_anti").select(
            *events.columns
        )

    def replace_days(self, write: Callable[[TableFolder], object]) -> None:
        """Call ``write`` to populate a new version, then publish its day partitions atomically.

        Each written partition replaces all of this snapshot's data for that day.
        """
        version = f"v{uuid.uuid4().hex}"
        path = f"{self._versions.location.path}/{VERSION}={version}"
        target = TableFolder(self._stage.spark, path, self._stream.schema, DAY_COLUMNS)
        write(target)
        days = target.location.find(_DAY_FOLDERS)
        self._covered(version).overwrite(self._covered_with(days))
        self._manifest.update(
            days=self._days | dict.fromkeys(days, version), latest=version
        )

    def _covered_with(self, days: Collection[str]) -> DataFrame:
        is_replaced = substring_index("file", "/", len(DAY_COLUMNS)).isin(list(days))
        compacted = self._logged().join(
            self._covered(self._latest).read(), "file", "left_semi"
        )
        return self._logged().filter(is_replaced).union(compacted.filter(~is_replaced))

    def _covered(self, version: str | None) -> TableFolder:
        """Return the table of streaming files compacted into ``version`` or an earlier one."""
        path = f"{self._versions.location.path}/_covered/{version}"
        return TableFolder(self._stage.spark, path, _FILES)

    def _logged(self) -> DataFrame:
        """Return each committed ``file`` as a path relative to the sink directory."""
        spark = self._stage.spark
        if not self._log_files:
            return empty_dataframe(spark, _FILES)
        # Spark's file sources skip files in a sink's metadata log, even when given explicit paths.
        lines = spark.sparkContext.textFile(",".join(self._log_files), 1)
        entries = spark.read.schema("path string").json(lines).dropna()
        return entries.select(
            substring_index("path", "/", -len(DAY_COLUMNS) - 1).alias("file")
        )


def _archive_table(sink: TableFolder) -> TableFolder:
    return TableFolder(
        sink.spark, sink.location.path, StructType.fromDDL(MESSAGE_SCHEMA)
    )


def _current_log_files(log: Location) -> list[str]:
    """Return the sink's metadata log files from the latest log compaction onwards.

    A file sink logs each batch as JSON lines. ``N.compact`` consolidates all earlier log files.
    """
    batches = {
        int(name.partition(".")[0]): name for name in log.names() if name[0].isdigit()
    }
    first = max(
        (batch for batch, name in batches.items() if name.endswith(".compact")),
        default=0,
    )
    return [(log / name).path for batch, name in batches.items() if batch >= first]
