"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playlytics.sources.folders import TableFolder

DEFAULT_INTERVAL = "120 seconds"

_POLL_SECONDS = 0.5

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Use RocksDB unless the session configures a state store, so that state can exceed the heap size.
_STATE_STORE_DEFAULTS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, partitioning and watermark settings for a streaming query.

    Attributes:
        interval: Micro-batch trigger interval. ``None`` processes all available data and stops.
        partitions: Number of shuffle and state partitions; defaults to the session's shuffle
            partitions. An existing checkpoint keeps the number that it was created with.
        horizon: Watermark delay, such as ``"7 days"``, for jobs that keep state in Spark. Older
            state is evicted and late events are dropped. By default, all state and events are kept.
    """

    interval: str | None = DEFAULT_INTERVAL
    partitions: int | None = None
    horizon: str | None = None

    def without_horizon(self) -> "Pace":
        """Return self for a job with no evictable state; raise ``ValueError`` if a horizon is set."""
        if self.horizon is not None:
            raise ValueError(
                "this job has no state that a horizon could release; leave it out"
            )
        return self


DRAIN = Pace(interval=None)
"""Settings for a bounded run with the ``availableNow`` trigger."""


@dataclass(frozen=True)
class LiveJob:
    """A running streaming query and a function to ``read`` its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        await_all([self.query])
        return self.read()


def append_parquet(
    rows: DataFrame, folder: TableFolder, checkpoint: str, pace: Pace, **options: str
) -> StreamingQuery:
    """Append a stream to a partitioned Parquet directory. Readers see only committed batches."""
    writer = rows.writeStream.format("parquet").outputMode("append")
    writer = writer.partitionBy(*folder.partition_by).options(
        path=folder.location.path, **options
    )
    return _start(rows.sparkSession, writer, checkpoint, pace)


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
    writer = rows.writeStream.foreachBatch(process_batch).outputMode("update")
    return _start(rows.sparkSession, writer, checkpoint, pace)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, pace: Pace
) -> StreamingQuery:
    session_conf = spark.conf.getAll
    defaults = {} if _STATE_STORE in session_conf else _STATE_STORE_DEFAULTS
    overrides = {
        key: value for key, value in defaults.items() if key not in session_conf
    }
    if pace.partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = str(pace.partitions)
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    # A query copies the session config on start, so the original values can be restored right away.
    with _override_conf(spark, overrides):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _override_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
