"""Queries that run the streaming jobs over all available messages in a dataset.

Each query runs in a temporary directory and returns the output that the job wrote there.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playlytics.operators.combine import union_topics
from playlytics.operators.skew import shuffle_tasks, stored_bytes
from playlytics.session import scratch_folder
from playlytics.sources.broker import KafkaBroker, MessageSource
from playlytics.sources.dataset import STAGE_FOLDER, Dataset
from playlytics.sources.stage import Stage
from playlytics.streaming.deduplicate import LISTEN_IDENTITY
from playlytics.streaming.ingest import ingest
from playlytics.streaming.live_jobs import LIVE_JOBS
from playlytics.streaming.logins import PAIR_PARTITIONS
from playlytics.streaming.runner import DRAIN, Pace
from playlytics.topics import AUTH, DAY_COLUMNS, LISTENS, PAGE_VIEWS, TOPICS, Topic

BROKER_SETTING = "spark.playlytics.brokers"
"""Spark config key for the Kafka bootstrap servers used by :func:`ingest_live_broker`."""

ROOT_SETTING = "spark.playlytics.root"
"""Spark config key for the deployment root directory used by :func:`ingest_live_broker`."""

_BYTES_PER_PARTITION = 64 * 2**20


def ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three topics concurrently and count the staged rows per topic and day."""
    return _rows_per_day(
        _drain_to_stage(spark, Dataset(spark, data_dir).replay, TOPICS)
    )


def ingest_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each listen message as a typed row, partitioned by event date."""
    return _staged(spark, data_dir, LISTENS)


def ingest_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each page-view message as a typed row, partitioned by event date."""
    return _staged(spark, data_dir, PAGE_VIEWS)


def ingest_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each login message as a typed row, partitioned by event date."""
    return _staged(spark, data_dir, AUTH)


def ingest_live_broker(
    spark: SparkSession, data_dir: str, root: str | None = None, pace: Pace = DRAIN
) -> DataFrame:
    """Incrementally stage new Kafka messages and count the staged rows per topic and day.

    The broker is configured by ``spark.playlytics.brokers``. Staged data, checkpoints and raw
    messages are stored under ``root``, which defaults to ``spark.playlytics.root``. If ``pace`` has
    a trigger interval, ingestion continues until the streams are stopped. If no broker is set, the
    dataset's archived messages are replayed instead, and the root falls back to a temporary directory.
    """
    servers = spark.conf.get(BROKER_SETTING, None)
    root = root or spark.conf.get(ROOT_SETTING, None)
    if servers and not root:
        raise ValueError(
            f"set {ROOT_SETTING}, so that the next run can resume from this one"
        )
    root = root or scratch_folder(spark, "root")
    dataset = Dataset(spark, data_dir)
    source = (
        KafkaBroker(spark, servers).subscribe if servers else dataset.source_for(root)
    )
    stage = Stage(spark, f"{root}/{STAGE_FOLDER}")
    ingest(source, stage, TOPICS, pace)
    return _rows_per_day(stage)


def stream_dedup_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage listens, deduplicating redelivered messages."""
    return _drain(spark, data_dir, "dedup_listens").select(*LISTEN_IDENTITY)


def stream_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the users mart incrementally, directly from the listen topic."""
    return _drain(spark, data_dir, "daily_users")


def stream_hourly_state_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listens that reached the broker within two hours, per hour and state."""
    return _drain(spark, data_dir, "hourly_state_listens")


def stream_top_artists_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per one-hour window, sliding every 15 minutes."""
    return _drain(spark, data_dir, "top_artists_sliding")


def stream_artist_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens and qualified streams per day and artist, ahead of the daily load."""
    return _drain(spark, data_dir, "artist_streams")


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's page views into visits with a 30-minute inactivity gap."""
    return _drain(spark, data_dir, "user_visits")


def stream_user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest profile from staged and incoming page views."""
    return _drain(spark, data_dir, "user_profile_upsert")


def stream_artist_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists in each account's new listens that are absent from its staged history."""
    return _drain(spark, data_dir, "artist_discoveries")


def stream_login_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with five or more failed logins in a ten-minute window."""
    return _drain(spark, data_dir, "login_failure_alerts")


def stream_login_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each login to its session's listens in the next ten minutes."""
    return _drain(spark, data_dir, "login_listens").drop(*PAIR_PARTITIONS)


def _drain(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Run the job for ``table`` over all available messages and return its output.

    Each state partition costs a commit, so the partition count exceeds the core count only when
    the input size requires it.
    """
    dataset = Dataset(spark, data_dir)
    job = LIVE_JOBS[table]
    input_bytes = sum(stored_bytes(dataset.messages(topic)) for topic in job.topics)
    input_bytes += sum(stored_bytes(dataset.staged(topic)) for topic in job.history)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_PARTITION
    )
    pace = replace(DRAIN, partitions=min(num_partitions, shuffle_tasks(spark)))
    return job.start(
        dataset.replay, dataset.staged, scratch_folder(spark, "stream"), pace
    ).result()


def _drain_to_stage(
    spark: SparkSession, source: MessageSource, topics: Sequence[Topic]
) -> Stage:
    stage = Stage(spark, scratch_folder(spark, "stage"), archive=False)
    ingest(source, stage, topics, DRAIN)
    return stage


def _staged(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    return _drain_to_stage(spark, Dataset(spark, data_dir).replay, [topic]).read(topic)


def _rows_per_day(stage: Stage) -> DataFrame:
    days_df = union_topics(lambda topic: stage.read(topic).select(*DAY_COLUMNS))
    return days_df.groupBy("topic", *DAY_COLUMNS).agg(count("*").alias("staged_rows"))
