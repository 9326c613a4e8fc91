"""Test that live table results are independent of message order, batching and restarts."""

import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playlytics.sources.dataset import Dataset
from playlytics.streaming import accounts, counts, delta_table, logins
from playlytics.streaming.delta_table import DeltaTable
from playlytics.streaming.live_jobs import DELTA_TABLES, LIVE_JOBS
from playlytics.streaming.live_table import LiveTable
from playlytics.streaming.runner import Pace
from playlytics.topics import PAGE_VIEWS
from tests.support import (
    FileBackedTopic,
    assert_results_equal,
    utc_timestamp,
    march_date,
    epoch_millis,
    collect_sorted_rows,
    run_sql,
    staged,
)

AVAILABLE_NOW_SETTINGS = Pace(interval=None, partitions=2)


@pytest.fixture
def inbox(spark, tmp_path) -> FileBackedTopic:
    return FileBackedTopic(spark, tmp_path / "inbox")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_out_of_order_stream_matches_batch_after_restart(
    spark, hostile, tmp_path, root, name
):
    spec = LIVE_JOBS[name]
    read_history = Dataset(spark, hostile).staged
    sources = {
        topic: FileBackedTopic(spark, tmp_path / topic.name) for topic in spec.topics
    }
    for batch_indices in ([0], [1, 2]):
        for topic, source in sources.items():
            table = pq.read_table(f"{hostile}/topic_{topic.short_name}.parquet")
            shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
            for batch_index in batch_indices:
                source.deliver_table(table.take(shuffled_indices[batch_index::3]))
        result_df = spec.start(
            lambda topic: sources[topic].stream(),
            read_history,
            root,
            AVAILABLE_NOW_SETTINGS,
        ).result()
    expected = run_sql(hostile, f"SELECT * FROM stream_{name}")
    assert_results_equal(result_df.select(expected.column_names), expected)


@pytest.mark.parametrize("crashing_batch", [0, 1])
@pytest.mark.parametrize(
    ("name", "counter"),
    [
        ("user_profile_upsert", "page_views"),
        ("artist_streams", "listens"),
        ("artist_discoveries", "listens"),
        ("daily_users", "amount"),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, inbox, root, monkeypatch, name, counter, crashing_batch
):
    table_cls = DeltaTable if name in DELTA_TABLES else LiveTable
    original_apply = table_cls.apply

    def apply_and_crash(table, batch, batch_id):
        original_apply(table, batch, batch_id)
        if batch_id == crashing_batch:
            raise OSError("lost before the checkpoint")

    def run_job():
        read_empty_history = partial(staged, spark, rows=[])
        return (
            LIVE_JOBS[name]
            .start(inbox.stream, read_empty_history, root, AVAILABLE_NOW_SETTINGS)
            .result()
        )

    event = {"userId": 1, "sessionId": 1, "artist": "A"}
    inbox.deliver(event | {"ts": epoch_millis("11:00"), "firstName": "Ada"})
    inbox.deliver(event | {"ts": epoch_millis("11:01"), "firstName": "Bo"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table_cls, "apply", apply_and_crash)
        run_job()
    assert collect_sorted_rows(run_job(), counter) == [(2,)]


def test_batch_does_not_rewrite_unaffected_partitions(inbox, root):
    inbox.deliver({"ts": epoch_millis("10:00"), "firstName": "Ada"})
    counts.start_daily_users(inbox.stream(), root, AVAILABLE_NOW_SETTINGS).result()
    first_day_files = sorted(Path(root).glob("data/t_date=2024-03-01/*"))
    inbox.deliver({"ts": epoch_millis("2024-03-02 10:00")})
    inbox.deliver({"ts": None})
    result_df = counts.start_daily_users(
        inbox.stream(), root, AVAILABLE_NOW_SETTINGS
    ).result()
    assert collect_sorted_rows(result_df, "t_date", "amount") == [
        (march_date(1), 1),
        (march_date(2), 0),
    ]
    assert sorted(Path(root).glob("data/t_date=2024-03-01/*")) == first_day_files


def test_late_listen_reclassifies_previous_listen_as_skip(inbox, root):
    def run_and_collect():
        result_df = counts.start_artist_streams(
            inbox.stream(), root, AVAILABLE_NOW_SETTINGS
        ).result()
        return collect_sorted_rows(result_df, "artist", "listens", "streams")

    listen = {"userId": 1, "sessionId": 1, "duration": 100.0}
    inbox.deliver(listen | {"artist": "A", "ts": epoch_millis("10:00")})
    assert run_and_collect() == [("A", 1, 1)]
    inbox.deliver(listen | {"artist": "B", "ts": epoch_millis("10:00:30")})
    assert run_and_collect() == [("A", 1, 0), ("B", 1, 1)]


def test_late_page_view_merges_two_visits_across_midnight(inbox, root):
    def process_page_views(*times: str):
        inbox.deliver(*({"userId": 1, "ts": epoch_millis(time)} for time in times), {})
        result_df = accounts.start_user_visits(
            inbox.stream(), root, AVAILABLE_NOW_SETTINGS
        ).result()
        return collect_sorted_rows(result_df, "started", "ended", "page_views")

    first_ts = "23:40"
    second_ts = "2024-03-02 00:40"
    third_ts = "2024-03-02 01:10:00.001"
    assert (
        len(process_page_views(first_ts, second_ts, third_ts))
        == len(process_page_views())
        == 3
    )
    assert process_page_views("2024-03-02 00:10") == [
        (utc_timestamp(first_ts), utc_timestamp(second_ts), 3),
        (utc_timestamp(third_ts), utc_timestamp(third_ts), 1),
    ]


@pytest.mark.parametrize("name", DELTA_TABLES)
def test_small_batch_does_not_read_or_rewrite_existing_files(spark, tmp_path, name):
    def count_rows_written(num_accounts: int) -> int:
        table_dir = tmp_path / str(num_accounts)
        source = FileBackedTopic(spark, tmp_path / f"inbox-{num_accounts}")
        event = {"sessionId": 1, "ts": epoch_millis("10:00")}
        backlog = [event | {"userId": n, "artist": str(n)} for n in range(num_accounts)]
        read_history = partial(
            staged,
            spark,
            rows=[{"userId": 1, "ts": utc_timestamp("09:00"), "artist": "known"}],
        )
        source.deliver(*backlog)
        LIVE_JOBS[name].start(
            source.stream, read_history, str(table_dir), AVAILABLE_NOW_SETTINGS
        ).result()
        old_files = set(table_dir.rglob("*.parquet"))
        for file in old_files:
            # Corrupt the file on purpose so that any attempt to read it fails.
            file.write_bytes(b"not parquet")
        source.deliver(
            *(event | {"ts": epoch_millis("2024-03-02")} for event in backlog[:3])
        )
        LIVE_JOBS[name].start(
            source.stream, read_history, str(table_dir), AVAILABLE_NOW_SETTINGS
        ).result()
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(table_dir.rglob("*.parquet")) - old_files
        )

    assert 3 <= count_rows_written(100) == count_rows_written(1000) <= 6


def test_segment_compaction_limits_files_read(spark, root, monkeypatch):
    monkeypatch.setattr(delta_table, "SEGMENT_SPANS", (4, 2, 1))
    table = DeltaTable(spark, root, spark.range(0).schema)
    table.seed(spark.range(-1, 0))
    for batch_id, expected_segments in enumerate([1, 1, 2, 1, 2, 2, 3, 2, 3]):
        table.apply(spark.range(batch_id, batch_id + 1), batch_id)
        assert collect_sorted_rows(table.read()) == list(zip(range(-1, batch_id + 1)))
        assert len(table.read().inputFiles()) == 1 + expected_segments


@pytest.mark.parametrize("name", [*DELTA_TABLES, "hourly_state_listens"])
def test_horizon_is_rejected_when_it_would_evict_no_state(spark, inbox, root, name):
    read_empty_history = partial(staged, spark, rows=[])
    with pytest.raises(ValueError, match="horizon"):
        LIVE_JOBS[name].start(
            inbox.stream,
            read_empty_history,
            root,
            replace(AVAILABLE_NOW_SETTINGS, horizon="1 day"),
        )


def test_older_page_view_does_not_overwrite_profile(spark, inbox, root):
    history_df = staged(
        spark,
        PAGE_VIEWS,
        [{"userId": 1, "ts": utc_timestamp("11:00"), "level": "paid"}],
    )
    inbox.deliver(
        {"userId": 1, "ts": epoch_millis("10:00"), "level": "free", "city": "Oslo"}
    )
    result_df = accounts.start_user_profiles(
        inbox.stream(), history_df, root, AVAILABLE_NOW_SETTINGS
    ).result()
    assert collect_sorted_rows(result_df, "first_seen", "level", "city") == [
        (utc_timestamp("10:00"), "paid", None)
    ]


def test_allowed_lateness_bounds_are_inclusive(inbox, root):
    times = ["09:59:59.999", "10:00", "12:05", "12:05:00.001", "2030-01-01"]
    inbox.deliver(*({"ts": epoch_millis(time)} for time in times), arrival="12:00")
    result_df = counts.start_hourly_state_listens(
        inbox.stream(), root, AVAILABLE_NOW_SETTINGS
    ).result()
    assert collect_sorted_rows(result_df, "hour_start", "listens") == [
        (utc_timestamp("10:00"), 1),
        (utc_timestamp("12:00"), 1),
    ]


def test_alert_is_raised_on_fifth_distinct_failure_and_then_updated(inbox, root):
    def process_login_failures(*minutes: int):
        failure = {"sessionId": 1, "success": False}
        inbox.deliver(
            *(failure | {"ts": epoch_millis(f"10:0{minute}")} for minute in minutes)
        )
        result_df = logins.start_login_failure_alerts(
            inbox.stream(), root, AVAILABLE_NOW_SETTINGS
        ).result()
        return collect_sorted_rows(result_df, "failures", "alert_ts", "last_ts")

    assert process_login_failures(1, 2, 3, 4, 4) == []
    assert process_login_failures(9) == [
        (5, utc_timestamp("10:09"), utc_timestamp("10:09"))
    ]
    assert process_login_failures(0) == [
        (6, utc_timestamp("10:04"), utc_timestamp("10:09"))
    ]


def test_late_login_joins_listens_in_following_ten_minutes(
    spark, inbox, root, tmp_path
):
    session = {"userId": 1, "sessionId": 1}
    auth_source = FileBackedTopic(spark, tmp_path / "attempts")
    times = ["10:19:59.999", "10:20", "10:30", "10:30", "10:30:00.001"]
    inbox.deliver(*(session | {"ts": epoch_millis(time)} for time in times))
    auth_source.deliver(session | {"ts": epoch_millis("10:20"), "success": False})
    auth_source.deliver(session | {"ts": epoch_millis("10:20"), "success": True})
    joined_df = logins.start_login_listens(
        auth_source.stream(), inbox.stream(), root, AVAILABLE_NOW_SETTINGS
    ).result()
    assert collect_sorted_rows(joined_df, "login_offset", "listen_offset") == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("dedup_listens", 2),
        ("daily_users", 2),
        ("top_artists_sliding", 8),
        ("login_listens", 2),
    ],
)
def test_horizon_evicts_old_state_and_ignores_future_timestamps(
    inbox, root, name, rows
):
    event = {"userId": 1, "sessionId": 1, "artist": "A", "success": True}
    inbox.deliver(
        event | {"ts": epoch_millis("10:00")},
        event | {"ts": epoch_millis("2030-01-01")},
    )
    inbox.deliver(event | {"ts": epoch_millis("2024-03-09")}, arrival="2024-03-09")
    job = LIVE_JOBS[name].start(
        inbox.stream, None, root, replace(AVAILABLE_NOW_SETTINGS, horizon="1 day")
    )
    assert job.result().count() == rows
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in job.query.recentProgress
        )
        > 0
    )
