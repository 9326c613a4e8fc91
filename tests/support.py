"""Test helpers for building small inputs and comparing results."""

import datetime as dt
import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.types import StructType

from playlytics.expected_sql import expand_dependencies
from playlytics.functions import utc
from playlytics.sources.broker import MESSAGE_SCHEMA, replay_messages
from playlytics.sources.literals import literal_rows
from playlytics.topics import EVENT_DATE, Topic

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}
"""Spark config that disables auto-broadcast and lets a few thousand rows trigger AQE skew joins."""


def utc_timestamp(text: str) -> dt.datetime:
    """Parse a UTC timestamp. A time-only value such as ``10:30`` defaults to 2024-03-01."""
    text = text if "-" in text else f"2024-03-01 {text}"
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def epoch_millis(text: str) -> int:
    """Parse ``text`` with :func:`utc_timestamp` and return epoch milliseconds."""
    return round(utc_timestamp(text).timestamp() * 1000)


def march_date(day: int) -> dt.date:
    """Return the date for the given day of March 2024."""
    return dt.date(2024, 3, day)


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    values = ([row.get(name) for name in schema.names] for row in rows)
    return literal_rows(spark, values, schema.toDDL())


def staged(spark: SparkSession, topic: Topic, rows: Iterable[dict]) -> DataFrame:
    """Create a staging DataFrame, deriving date partition columns from ``ts`` unless provided."""

    def get_partition_values(ts: dt.datetime | None) -> dict:
        return {"year": ts.year, "month": ts.month, "day": ts.day} if ts else {}

    return create_df(
        spark,
        topic.stage_schema,
        (get_partition_values(row.get("ts")) | row for row in rows),
    )


def core(spark: SparkSession, topic: Topic, rows: Iterable[dict]) -> DataFrame:
    """Create a warehouse DataFrame. Rows default to a full play at noon with a surrogate key."""
    defaults = {
        "sk": "key",
        topic.time_column: utc_timestamp("12:00"),
        "listen_duration": 100,
    }
    defaults["song_duration"] = 100
    df = create_df(spark, topic.core_schema, (defaults | row for row in rows))
    return df.withColumn(EVENT_DATE, utc.date(topic.time_column))


def payload(message: dict | bytes | None) -> bytes | None:
    """Serialize a dict to JSON bytes; return any other value unchanged."""
    return json.dumps(message).encode() if isinstance(message, dict) else message


def messages(spark: SparkSession, values: Iterable[dict | bytes | None]) -> DataFrame:
    """Create a DataFrame of broker messages with offsets from 0 and an arrival time of noon."""
    rows = (
        (offset, utc_timestamp("12:00"), payload(value), 0)
        for offset, value in enumerate(values)
    )
    return literal_rows(spark, rows, MESSAGE_SCHEMA)


class FileBackedTopic:
    """A fake broker topic backed by a directory. Each delivery becomes one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._delivered = 0

    def deliver(self, *values: dict | bytes | None, arrival: str = "12:00") -> None:
        """Append messages to the topic, assigning the next sequential offsets."""
        columns = {
            "msg_offset": pa.array(
                range(self._delivered, self._delivered + len(values))
            ),
            "broker_ts": pa.array([utc_timestamp(arrival)] * len(values)),
            "value": pa.array(map(payload, values), pa.binary()),
        }
        self.deliver_table(pa.table(columns))

    def deliver_table(self, table: pa.Table) -> None:
        """Append the messages in ``table`` as a single Parquet file."""
        temp_path = self._folder / "_unfinished"
        pq.write_table(table, temp_path)
        temp_path.rename(self._folder / f"{self._delivered:09d}.parquet")
        self._delivered += len(table)

    def stream(self, topic: Topic | None = None) -> DataFrame:
        """Return the messages as a streaming DataFrame. ``topic`` is ignored."""
        return replay_messages(self._spark, str(self._folder), maxFilesPerTrigger=1)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, with nulls last and times in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query on a dataset. It may reference the library's SQL files as tables."""
    return (
        _get_connection(data_dir).sql(expand_dependencies(statement)).to_arrow_table()
    )


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = result.toArrow()
    assert _columns(actual) == _columns(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_file_mtimes(directory: Path | str, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each matching file under a local directory, recursively."""
    paths = Path(str(directory).removeprefix("file:")).rglob(pattern)
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, reflecting any execution so far."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame collected, counted or saved within the block."""
    plans = []

    def wrap_action(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    target if isinstance(target, DataFrame) else target._df
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        "collect": ClassicDataFrame,
        "count": ClassicDataFrame,
        "save": DataFrameWriter,
    }
    with pytest.MonkeyPatch.context() as patch:
        for name, cls in actions.items():
            patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield plans


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return [(column.name, normalize_type(column.type)) for column in table.schema]


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (1, value is None)
    return (0, float(f"{value:.9g}") if isinstance(value, float) else value)


def _close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b
