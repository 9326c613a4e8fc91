"""Test ingestion into staging and the pipeline to the marts. Malformed messages are synthetic."""

import shutil
import time
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, raise_error

from playlytics.plans.flow import run_flow
from playlytics.sources.broker import KafkaBroker, replay_messages
from playlytics.sources.stage import Stage
from playlytics.sources.warehouse import Warehouse
from playlytics.streaming import queries
from playlytics.streaming.ingest import ingest, start_ingest
from playlytics.streaming.runner import DRAIN, Pace
from playlytics.topics import AUTH, LISTENS, TOPICS
from tests.support import (
    FileBackedTopic,
    utc_timestamp,
    march_date,
    messages,
    epoch_millis,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def inbox(spark, tmp_path) -> FileBackedTopic:
    return FileBackedTopic(spark, tmp_path / "inbox")


@pytest.fixture
def stage(spark, tmp_path) -> Stage:
    return Stage(spark, str(tmp_path / "stage"))


def test_restart_stages_messages_exactly_once_by_event_date(
    spark, inbox, stage, tmp_path
):
    def ingest_and_get_days() -> list:
        ingest(inbox.stream, stage, [AUTH], DRAIN)
        return [day for (day,) in collect_sorted_rows(stage.read(AUTH), "day")]

    duplicate_event = {"ts": epoch_millis("2024-03-05 10:00")}
    inbox.deliver(duplicate_event, duplicate_event, b"cut off {")
    assert ingest_and_get_days() == [5, 5, None]
    inbox.deliver({"ts": epoch_millis("2024-03-01 10:00")}, arrival="2024-03-06 10:00")
    assert ingest_and_get_days() == ingest_and_get_days() == [1, 5, 5, None]
    topic_dir = tmp_path / "stage" / "auth_events"
    assert (topic_dir / "data/year=2024/month=3/day=1").is_dir()
    assert (topic_dir / "checkpoints/commits").is_dir()


def test_readers_ignore_uncommitted_files(spark, inbox, stage, tmp_path):
    inbox.deliver({"ts": epoch_millis("10:00")})
    ingest(inbox.stream, stage, [AUTH], DRAIN)
    (committed_file,) = (tmp_path / "stage").rglob("*.parquet")
    shutil.copy(committed_file, committed_file.with_name("part-of-a-lost-task.parquet"))
    assert stage.read(AUTH).count() == 1


def test_retention_expires_sink_log_entries_without_deleting_files(
    spark, inbox, tmp_path
):
    stage = Stage(spark, str(tmp_path / "stage"), retention="1ms")
    for city in ("first", "second"):
        inbox.deliver({"city": city})
    with settings(spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}):
        ingest(inbox.stream, stage, [AUTH], DRAIN)
    assert ("first",) not in collect_sorted_rows(stage.read(AUTH), "city")
    assert len(list((tmp_path / "stage").rglob("*.parquet"))) == 2


def test_unbounded_ingest_keeps_consuming_messages(inbox, stage):
    assert Pace().interval == "120 seconds"
    job = start_ingest(inbox.stream, stage, AUTH, Pace("100 milliseconds"))
    try:
        for expected_count in (1, 2):
            inbox.deliver({"ts": epoch_millis("10:00")})
            deadline = time.monotonic() + 60
            while job.read().count() < expected_count and time.monotonic() < deadline:
                job.query.processAllAvailable()
            assert job.read().count() == expected_count
        assert job.query.isActive
    finally:
        job.query.stop()


def test_stream_failure_stops_other_streams(spark, inbox, stage):
    def read_stream(topic):
        error_col = raise_error(lit("broker gone")).cast("binary")
        return (
            inbox.stream().withColumn("value", error_col)
            if topic is AUTH
            else inbox.stream()
        )

    inbox.deliver({})
    with pytest.raises(StreamingQueryException, match="broker gone"):
        ingest(read_stream, stage, pace=Pace("100 milliseconds"))
    assert spark.streams.active == []


def test_startup_failure_stops_running_streams(spark, inbox, stage):
    source = mock.Mock(side_effect=[inbox.stream(), OSError("no such topic")])
    with pytest.raises(OSError):
        ingest(source, stage)
    assert spark.streams.active == []


def test_starting_stream_preserves_session_config(spark, inbox, stage):
    original_conf = spark.conf.getAll
    ingest(inbox.stream, stage, [AUTH], Pace(None, partitions=3))
    assert spark.conf.getAll == original_conf


def test_broker_subscribes_from_earliest_offset_and_tolerates_data_loss(spark):
    records_df = messages(spark, [b"{}"]).toDF(
        "offset", "timestamp", "value", "partition"
    )
    session = mock.Mock(conf=spark.conf)
    reader = session.readStream.format.return_value
    reader.options.return_value.load.return_value = records_df.withColumn(
        "key", lit(None)
    )
    broker = KafkaBroker(
        session, "broker.example:9092", extra_options={"minPartitions": "64"}
    )

    messages_df = broker.subscribe(LISTENS)

    session.readStream.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "listen_events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "4000000",
    }
    assert (
        KafkaBroker(spark, "broker.example:9092").options(AUTH)["minPartitions"] == "8"
    )
    assert collect_sorted_rows(messages_df) == [(0, utc_timestamp("12:00"), b"{}", 0)]


def test_live_broker_ingest_resumes_from_configured_root(
    spark, inbox, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(queries.BROKER_SETTING, "broker.example:9092")
    monkeypatch.setattr(KafkaBroker, "subscribe", lambda broker, topic: inbox.stream())
    with pytest.raises(ValueError, match="resume"):
        queries.ingest_live_broker(session, "unused")
    session.conf.set(queries.ROOT_SETTING, str(tmp_path))
    for expected_count in (1, 2):
        inbox.deliver({"ts": epoch_millis("10:00")})
        counts_df = queries.ingest_live_broker(session, "unused")
        assert collect_sorted_rows(counts_df, "staged_rows") == [
            (expected_count,)
        ] * len(TOPICS)


def test_batch_writes_one_file_per_small_partition_regardless_of_input_tasks(
    spark, inbox, stage, tmp_path
):
    for _ in range(4):
        inbox.deliver({"ts": epoch_millis("10:00")}, {"ts": epoch_millis("2024-02-27")})
    ingest(
        lambda topic: replay_messages(spark, str(tmp_path / "inbox")),
        stage,
        [AUTH],
        DRAIN,
    )
    assert len(stage.read(AUTH).inputFiles()) == 2


def test_large_partition_is_written_by_multiple_tasks(spark, inbox, stage, tmp_path):
    for file_index in range(4):
        inbox.deliver(
            *({"ts": epoch_millis("10:00") + 4 * i + file_index} for i in range(500))
        )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        ingest(
            lambda topic: replay_messages(spark, str(tmp_path / "inbox")),
            stage,
            [AUTH],
            DRAIN,
        )
    assert len(stage.read(AUTH).inputFiles()) > 1


def test_run_flow_is_idempotent(spark, inbox, stage):
    listen = {"userId": 1, "sessionId": 1, "duration": 100.0}
    inbox.deliver(
        listen | {"song": "skipped", "ts": epoch_millis("10:00")}, {"ts": 0}, None
    )
    inbox.deliver(listen | {"song": "heard", "ts": epoch_millis("10:00:30")})
    warehouse = Warehouse.scratch(spark)

    def run_pipeline() -> list:
        marts = run_flow(
            inbox.stream,
            stage,
            warehouse,
            march_date(1),
            march_date(2),
            mart_database=warehouse.database,
        )
        assert collect_sorted_rows(spark.table(marts["v_top_songs"])) == [
            (march_date(1), "heard", 1)
        ]
        return [collect_sorted_rows(warehouse.table(topic).read()) for topic in TOPICS]

    tables = run_pipeline()
    assert list(map(len, tables)) == [2, 2, 2]
    assert run_pipeline() == tables
