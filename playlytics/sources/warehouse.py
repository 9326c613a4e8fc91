"""Warehouse layer: one date-partitioned table per topic, registered in the Spark catalog."""

import datetime as dt
import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from playlytics.functions import utc
from playlytics.session import scratch_folder
from playlytics.sources.files import Location
from playlytics.sources.folders import NULL_PARTITION, TableFolder
from playlytics.sources.journal import LoadJournal
from playlytics.sources.literals import empty_dataframe
from playlytics.sources.manifest import Manifest
from playlytics.topics import EVENT_DATE, STAGED_DATE, Topic

CORE_DATABASE = "music_core"

_SETTINGS = ("database", "all_fields", "file_format")


def high_water_mark(rows: DataFrame, time_column: str) -> DataFrame:
    """Return one row with ``max_date``, the latest UTC date in ``time_column``, or null if none."""
    return rows.agg(utc.date(F.max(time_column)).alias("max_date"))


class CoreTable:
    """The warehouse table for one topic, queryable in SQL as :attr:`name`.

    Rows are partitioned by event date, then by the staged date they were loaded from. This allows
    a whole load to be replaced even if its rows span multiple event dates.
    """

    def __init__(self, warehouse: "Warehouse", topic: Topic, folder: TableFolder):
        self.name = f"{warehouse.database}.{topic.name}"
        self.journal = LoadJournal(folder.location / "_loads")
        self._warehouse = warehouse
        self._time_column = topic.time_column
        self._folder = folder
        self._spark = folder.spark

    def read(self) -> DataFrame:
        """Return all rows with both partition columns, or no rows if the table does not exist."""
        return self._folder.read()

    def read_day(self, day: dt.date) -> DataFrame:
        """Return the rows loaded from one staged date."""
        folders = self._folder.location.find(f"{EVENT_DATE}=*/{STAGED_DATE}={day}")
        return self._folder.read_paths(folders)

    def loaded_days(self) -> set[dt.date]:
        """Return the staged dates that have been loaded, parsed from the partition paths."""
        folders = self._folder.location.find(f"{EVENT_DATE}=*/{STAGED_DATE}=*")
        return {_folder_date(basename(folder)) for folder in folders} - {None}

    def high_water_mark(self) -> dt.date | None:
        """Return the latest event date, or ``None``. Reads one row from the latest partition."""
        names = (
            name
            for name in self._folder.location.names()
            if name.startswith(EVENT_DATE)
        )
        for day in sorted(filter(None, map(_folder_date, names)), reverse=True):
            if not self._folder.read_partition({EVENT_DATE: day}).isEmpty():
                return day
        return None

    def create_or_replace(self, history: DataFrame | None = None) -> None:
        """Create or replace the table, optionally seeding it with the warehouse rows ``history``.

        Input with a staged date column is assumed to come from another table's :meth:`read`. Each
        source file then holds a single day, so the rows are written without a shuffle.
        """
        rows = (
            empty_dataframe(self._spark, self._folder.schema)
            if history is None
            else history
        )
        has_staged_date = STAGED_DATE in rows.columns
        date_columns = [EVENT_DATE] if has_staged_date else [EVENT_DATE, STAGED_DATE]
        write = self._folder.copy_from if has_staged_date else self._folder.overwrite
        was_registered = self._is_registered()
        write(
            rows.withColumns(dict.fromkeys(date_columns, utc.date(self._time_column)))
        )
        if was_registered:
            self._spark.sql(f"DROP TABLE {self.name}")
        self.register()

    def write_days(self, rows: DataFrame, days: Collection[dt.date]) -> None:
        """Write all ``rows`` for the staged ``days``, idempotently overwriting earlier loads.

        Days with no data in ``rows`` are left unchanged. Each task writes one file per day that it
        holds, so input spanning multiple days should already be partitioned by day.
        """
        location = self._folder.location
        pattern = f"{EVENT_DATE}=*/{STAGED_DATE}={{{','.join(map(str, days))}}}/part-*"
        before = set(location.find(pattern))
        self._folder.replace_partitions(rows, rebalance=False)
        after = set(location.find(pattern)) if before else set()
        rewritten = {file.split("/")[1] for file in after - before}
        stale_dirs = {
            dirname(file) for file in after & before if file.split("/")[1] in rewritten
        }
        self._folder.vacate(location / folder for folder in stale_dirs)
        self.register()

    def register(self) -> None:
        """Register the table and its partitions in the catalog, creating the table if needed."""
        if not self._folder.location.exists():
            self._folder.overwrite(empty_dataframe(self._spark, self._folder.schema))
        if not self._is_registered():
            self._warehouse.create_database()
            self._spark.sql(
                f"CREATE TABLE {self.name} ({self._folder.schema.toDDL()}) "
                f"USING {self._folder.file_format} PARTITIONED BY ({EVENT_DATE}, {STAGED_DATE}) "
                "LOCATION {location}",
                location=self._folder.location.uri,
            )
        # Add partitions explicitly so the catalog does not have to list every file in them.
        if folders := self._folder.location.find(f"{EVENT_DATE}=*/{STAGED_DATE}=*"):
            partitions = " ".join(map(_partition_clause, folders))
            self._spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")

    def _is_registered(self) -> bool:
        """Return whether the table is in the catalog. Raises if registered at another location."""
        if not self._spark.catalog.tableExists(self.name):
            return False
        (details,) = self._spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()
        registered = Location(self._spark, json.loads(details)["location"])
        if registered.uri != self._folder.location.uri:
            raise ValueError(
                f"{self.name} is the table at {registered.uri}; use another database"
            )
        return True


@dataclass(frozen=True)
class Warehouse:
    """The core tables, stored in ``root/TOPIC`` and named ``database.TOPIC``.

    With ``all_fields``, a table stores every event field instead of only its declared columns.
    ``file_format`` must be a Spark file format that preserves types, such as ``parquet`` or ``orc``.
    """

    spark: SparkSession
    root: str
    database: str = CORE_DATABASE
    all_fields: bool = False
    file_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, **settings: object) -> "Warehouse":
        """Create an empty warehouse in a scratch directory with a unique database name."""
        database = f"scratch_{uuid.uuid4().hex}"
        return cls(spark, scratch_folder(spark, "warehouse"), database, **settings)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the warehouse at ``root`` with its saved settings, falling back to the defaults."""
        metadata = cls(spark, root).manifest.read()
        return cls(
            spark,
            root,
            **{name: metadata[name] for name in _SETTINGS if name in metadata},
        )

    @property
    def manifest(self) -> Manifest:
        """The metadata that later jobs need in addition to ``root``."""
        return Manifest(Location(self.spark, f"{self.root}/_manifest"))

    def record(self, **extra: str) -> None:
        """Save the settings and any ``extra`` entries to the manifest for :meth:`open`."""
        self.manifest.update(
            **{name: getattr(self, name) for name in _SETTINGS}, **extra
        )

    def create_database(self) -> None:
        """Create the database in the catalog if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{location}}",
            location=Location(self.spark, f"{self.root}/_database").uri,
        )

    def table(self, topic: Topic) -> CoreTable:
        """Return the table for ``topic``. The table may not exist yet."""
        columns = _all_fields(topic) if self.all_fields else topic.core_schema.fields
        date_columns = [EVENT_DATE, STAGED_DATE]
        path = f"{self.root}/{topic.name}"
        schema = StructType(
            [*columns, *(StructField(name, DateType()) for name in date_columns)]
        )
        folder = TableFolder(self.spark, path, schema, date_columns, self.file_format)
        return CoreTable(self, topic, folder)


def _folder_date(name: str) -> dt.date | None:
    value = name.partition("=")[2]
    return None if value == NULL_PARTITION else dt.date.fromisoformat(value)


def _partition_clause(folder: str) -> str:
    event, staged = (
        f"'{day}'" if day else "NULL" for day in map(_folder_date, folder.split("/"))
    )
    return f"PARTITION ({EVENT_DATE} = {event}, {STAGED_DATE} = {staged})"


def _all_fields(topic: Topic) -> list[StructField]:
    renamed = [
        (
            StructField(topic.time_column, column.dataType)
            if column.name == "ts"
            else column
        )
        for column in topic.event_schema
    ]
    return [*renamed, StructField("sk", StringType())]
