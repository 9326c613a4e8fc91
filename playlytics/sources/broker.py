"""Streaming sources of raw messages: live from Kafka, or replayed from files."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playlytics.operators.skew import shuffle_tasks
from playlytics.topics import MESSAGE_COLUMNS, Topic

MESSAGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_COLUMNS.items()
)

_MESSAGES_PER_TASK = 500_000

MessageSource = Callable[[Topic], DataFrame]
"""A callable that reads a topic as a streaming DataFrame with schema :data:`MESSAGE_SCHEMA`."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka streaming source. Requires the ``spark-sql-kafka-0-10`` package.

    Attributes:
        spark: The Spark session used for reading.
        servers: Comma-separated bootstrap servers as ``host:port``.
        starting_offsets: The offsets to start from when a stream has no checkpoint.
        extra_options: Source options that extend or override the defaults.
    """

    spark: SparkSession
    servers: str
    starting_offsets: str = "earliest"
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self, topic: Topic) -> dict[str, str]:
        """Return the Kafka source options. Offsets the broker no longer retains are skipped.

        Read parallelism matches the session's shuffle parallelism, even for a single-partition
        topic. A backlog is consumed in micro-batches of 500,000 messages per task.
        """
        num_tasks = shuffle_tasks(self.spark)
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            "minPartitions": str(num_tasks),
            "maxOffsetsPerTrigger": str(num_tasks * _MESSAGES_PER_TASK),
            **self.extra_options,
        }

    def subscribe(self, topic: Topic) -> DataFrame:
        """Read the messages of ``topic`` as a streaming DataFrame."""
        kafka_df = (
            self.spark.readStream.format("kafka").options(**self.options(topic)).load()
        )
        messages = kafka_df.withColumnsRenamed(
            {"offset": "msg_offset", "timestamp": "broker_ts"}
        )
        return messages.select(*MESSAGE_COLUMNS)


def with_known_partition(messages: DataFrame) -> DataFrame:
    """Default ``partition`` to 0 for messages that were archived without one."""
    return messages.fillna({"partition": 0})


def replay_messages(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream the messages archived as Parquet in the folder or glob ``path``, as files appear.

    ``options`` are passed to the file source. Use ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``
    to limit the micro-batch size.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
    return with_known_partition(reader.parquet(path).select(*MESSAGE_COLUMNS))


def follow_json_lines(spark: SparkSession, root: str, topic: Topic) -> DataFrame:
    """Stream the JSON Lines files that producers write to ``root/TOPIC``, one message per line.

    Messages have a null offset and use the file modification time as their broker timestamp.
    """
    return spark.readStream.text(f"{root}/{topic.name}").select(
        lit(None).cast("long").alias("msg_offset"),
        col("_metadata.file_modification_time").alias("broker_ts"),
        col("value").cast("binary"),
        lit(0).alias("partition"),
    )
