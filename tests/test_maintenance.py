"""Tests for quarantine, compaction, deduplication and erasure. Malformed messages are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from playlytics.maintenance.backfill import backfill_fields
from playlytics.maintenance.compaction import compact, compact_stage, restore_stage
from playlytics.maintenance.deduplicate import write_deduplicated_listens
from playlytics.maintenance.erasure import erase_closed_accounts
from playlytics.maintenance.quarantine import quarantine, validate
from playlytics.maintenance.queries import stage_upkeep_to_core
from playlytics.plans.load import Loader
from playlytics.sources.folders import TableFolder, save_table
from playlytics.sources.manifest import Manifest
from playlytics.sources.stage import Stage
from playlytics.sources.warehouse import Warehouse
from playlytics.streaming.ingest import ingest
from playlytics.streaming.runner import DRAIN
from playlytics.topics import AUTH, LISTENS, PAGE_VIEWS, STAGED_DATE, TOPICS
from tests.support import (
    FileBackedTopic,
    utc_timestamp,
    get_file_mtimes,
    march_date,
    messages,
    epoch_millis,
    recorded_plans,
    collect_sorted_rows,
    settings,
    staged,
)


@pytest.fixture
def stage_with_a_closed_account(spark, tmp_path) -> Stage:
    """Return a stage where closed account 1 has some rows of day 1, all of day 2, none of day 3."""
    events = [
        {"userId": 1, "ts": utc_timestamp("2024-03-01"), "page": "Close Account"},
        {"userId": None, "ts": utc_timestamp("2024-03-01"), "page": "Close Account"},
        {"userId": 1, "ts": utc_timestamp("2024-03-02")},
        {"userId": 1, "ts": None},
        *[{"userId": 2, "ts": utc_timestamp("2024-03-03"), "page": "close account"}]
        * 2,
    ]
    stage = Stage(spark, str(tmp_path / "stage"))
    for topic in TOPICS:
        history = save_table(staged(spark, topic, events), str(tmp_path / topic.name))
        restore_stage(stage, topic, history.read())
    return stage


def test_quarantine_stores_raw_payload_and_first_rejection_reason(spark, tmp_path):
    rejects = [
        (None, "empty"),
        (b"", "empty"),
        (b" ", "malformed"),
        (b"\x80\xff", "malformed"),
    ]
    rejects += [(b'[{"ts":1}]', "malformed"), (b'{"ts":1', "malformed")]
    rejects += [
        (b'{"TS":1,"a":{"ts":1}}', "missing_ts"),
        (b'{"ts":null}', "missing_ts"),
    ]
    rejects += [
        (b'{"ts":%s}' % ts, "bad_ts")
        for ts in (b'"1"', b'"null"', b"1.0", b"-1", b"{}")
    ]
    messages_df = messages(
        spark, [value for value, _ in rejects] + [{"ts": 0, "userId": "odd"}]
    )
    quarantine(lambda topic: messages_df.limit(3), str(tmp_path))
    quarantined_df = quarantine(lambda topic: messages_df, str(tmp_path)).read()
    actual = collect_sorted_rows(
        quarantined_df.filter("topic = 'auth_events'"), "msg_offset", "value", "reason"
    )
    assert [row[1:] for row in actual] == rejects
    valid_df, _ = validate(lambda topic: messages_df)
    assert (
        valid_df.count() + quarantined_df.count() == len(TOPICS) * messages_df.count()
    )


def test_quarantine_distinguishes_partitions_and_handles_null_offsets(spark, tmp_path):
    base_df = messages(spark, [b"bad"])
    other_partition_df = base_df.withColumn("partition", lit(1))
    null_offset_df = base_df.withColumn("msg_offset", lit(None).cast("long"))
    quarantine(lambda topic: base_df.union(null_offset_df), str(tmp_path))
    quarantine_table = quarantine(
        lambda topic: base_df.union(other_partition_df).union(null_offset_df),
        str(tmp_path),
    )
    actual = collect_sorted_rows(
        quarantine_table.read().filter("topic = 'auth_events'"),
        "partition",
        "msg_offset",
    )
    assert actual == [(0, 0), (0, None), (1, 0)]


def test_stage_read_includes_compacted_and_newly_ingested_data(spark, tmp_path):
    source = FileBackedTopic(spark, tmp_path / "inbox")
    stage = Stage(spark, str(tmp_path / "stage"))
    sent_events = []

    def ingest_batch() -> None:
        times = [epoch_millis("10:00"), epoch_millis("2024-03-02"), None]
        sent_events.extend({"userId": len(sent_events), "ts": time} for time in times)
        source.deliver(*sent_events[-3:])
        with settings(spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}):
            ingest(source.stream, stage, [AUTH], DRAIN)

    def verify_rows_and_count_files() -> int:
        assert collect_sorted_rows(stage.read(AUTH), "userId") == [
            (event["userId"],) for event in sent_events
        ]
        return len(stage.read(AUTH).inputFiles())

    ingest_batch()
    ingest_batch()
    compact_stage(stage, AUTH, (utc_timestamp("10:00").date(),) * 2)
    assert verify_rows_and_count_files() == 5
    ingest_batch()
    assert verify_rows_and_count_files() == 8
    mtimes_before = get_file_mtimes(stage.data_path(AUTH))
    for _ in range(2):
        compact_stage(stage, AUTH)
        assert verify_rows_and_count_files() == 3
    assert get_file_mtimes(stage.data_path(AUTH)) == mtimes_before


def test_added_field_is_backfilled_atomically_for_fully_archived_partitions(
    spark, tmp_path, monkeypatch
):
    source = FileBackedTopic(spark, tmp_path / "inbox")
    stage = Stage(spark, str(tmp_path / "stage"))

    def ingest_event(app_build: int, time: str = "10:00", archive: bool = True) -> None:
        source.deliver(
            {"userId": app_build, "appBuild": app_build, "ts": epoch_millis(time)}
        )
        ingest(source.stream, Stage(spark, stage.root, archive=archive), [AUTH], DRAIN)

    def read_app_builds() -> list:
        return [
            app_build
            for _, app_build in collect_sorted_rows(
                stage.read(AUTH), "userId", "appBuild"
            )
        ]

    ingest_event(1, "2024-02-01", archive=False)
    ingest_event(2)
    stage.add_fields(AUTH, "appBuild int")
    ingest_event(3)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Manifest, "update", None)
        backfill_fields(stage, AUTH)
    assert read_app_builds() == [None, None, 3]
    assert backfill_fields(stage, AUTH) == backfill_fields(stage, AUTH) == ["2024/2/1"]
    ingest_event(4)
    assert read_app_builds() == [None, 2, 3, 4]
    compact_stage(stage, AUTH)
    assert read_app_builds() == [None, 2, 3, 4]
    with pytest.raises(ValueError, match="another column"):
        stage.add_fields(AUTH, "appbuild string")


def test_compaction_copies_streaming_sink_files_without_modifying_them(spark, tmp_path):
    source = FileBackedTopic(spark, tmp_path / "inbox")
    stage = Stage(spark, str(tmp_path / "stage"))
    for _ in range(3):
        source.deliver(
            {"ts": epoch_millis("10:00")}, {"ts": epoch_millis("2024-03-02")}, None
        )
    ingest(source.stream, stage, [AUTH], DRAIN)
    mtimes_before = get_file_mtimes(tmp_path / "stage")
    assert len(get_file_mtimes(tmp_path / "stage", "*.parquet")) == 9
    for _ in range(2):
        compacted = compact(stage.read(AUTH), str(tmp_path / "copy"))
        assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
            stage.read(AUTH)
        )
        assert len(get_file_mtimes(tmp_path / "copy", "*.parquet")) == 3
    with pytest.raises(ValueError, match="belongs to a stream"):
        compact(stage.read(AUTH), stage.data_path(AUTH))
    assert get_file_mtimes(tmp_path / "stage") == mtimes_before


def test_compaction_splits_large_partition_into_evenly_sized_files(spark, tmp_path):
    rng, target_bytes = random.Random(0), 100_000
    events = [
        {"ts": utc_timestamp("10:00"), "city": rng.randbytes(50).hex()}
        for _ in range(4500)
    ]
    source = Stage(spark, str(tmp_path / "stage")).folder(AUTH)
    source.overwrite(
        staged(spark, AUTH, [*events, {"ts": utc_timestamp("2024-03-02")}])
    )
    compacted = compact(source.read(), str(tmp_path / "copy"), target_bytes)
    sizes = [
        path.stat().st_size
        for path in get_file_mtimes(tmp_path / "copy", "day=1/*.parquet")
    ]
    assert sizes == pytest.approx([target_bytes] * 5, rel=0.2)
    assert len(get_file_mtimes(tmp_path / "copy", "day=2/*.parquet")) == 1
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(source.read())


def test_deduplication_keeps_earliest_row_intact_per_session_item(spark, tmp_path):
    dedup_key = {"sessionId": 1, "itemInSession": 1}
    listens = [
        dedup_key | {"ts": None, "city": "timeless"},
        dedup_key
        | {"ts": utc_timestamp("2024-03-02"), "city": "retry", "song": "Home"},
        dedup_key | {"ts": utc_timestamp("23:59"), "city": "first"},
        *[{"sessionId": 1, "city": "no step"}] * 2,
    ]
    deduplicated_df = write_deduplicated_listens(
        staged(spark, LISTENS, listens), str(tmp_path)
    ).read()
    assert deduplicated_df.columns == [*LISTENS.stage_schema.names, "copies"]
    assert collect_sorted_rows(deduplicated_df, "city", "song", "day", "copies") == [
        ("first", None, 1, 3),
        *[("no step", None, None, 1)] * 2,
    ]


def test_erasure_rewrites_only_partitions_with_closed_accounts(
    stage_with_a_closed_account, tmp_path
):
    stage = stage_with_a_closed_account
    third_day_mtimes = get_file_mtimes(tmp_path, "day=3/*")
    erase_closed_accounts(stage)
    for topic in TOPICS:
        for events in (stage.read(topic), stage.versions(topic).read()):
            assert collect_sorted_rows(events, "userId", "day") == [
                (2, 3),
                (2, 3),
                (None, 1),
            ]
    assert get_file_mtimes(tmp_path, "day=3/*") == third_day_mtimes


def test_erasure_resumes_after_account_closure_event_is_deleted(
    stage_with_a_closed_account, monkeypatch
):
    stage = stage_with_a_closed_account
    replace_partitions = TableFolder.replace_partitions

    def fail_unless_page_views(folder, *args, **kwargs):
        if folder.location.path != stage.versions(PAGE_VIEWS).location.path:
            raise OSError("lost the cluster")
        replace_partitions(folder, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(TableFolder, "replace_partitions", fail_unless_page_views)
        erase_closed_accounts(stage)
    folders = [stage.versions(topic) for topic in TOPICS]
    assert [folder.read().filter("userId = 1").count() for folder in folders] == [
        3,
        0,
        3,
    ]
    assert stage.read(AUTH).filter("userId = 1").isEmpty()
    erase_closed_accounts(stage)
    assert [folder.read().filter("userId = 1").count() for folder in folders] == [
        0,
        0,
        0,
    ]


def test_catch_up_loads_same_days_from_partition_listing_and_data_scan(spark, tmp_path):
    source = FileBackedTopic(spark, tmp_path / "inbox")
    stage = Stage(spark, str(tmp_path / "stage"))
    events = [{"ts": utc_timestamp("2024-03-01")}] * 2 + [
        {"ts": utc_timestamp("2024-03-02"), "userId": 1},
        {"ts": None},
    ]
    events += [{"year": 2024, "month": month, "day": 3} for month in (3, 13, None)]
    history = save_table(staged(spark, AUTH, events), str(tmp_path / "history"))
    restore_stage(stage, AUTH, history.read())
    source.deliver(
        *({"ts": epoch_millis(str(march_date(day)))} for day in (1, 4, 9)), None
    )
    ingest(source.stream, stage, [AUTH], DRAIN)
    stage.closed_accounts().append(staged(spark, AUTH, [{"userId": 1}]))

    for staged_days in (None, stage.days):
        loader = Loader(stage.read, Warehouse.scratch(spark), staged_days)
        assert loader.catch_up(AUTH, march_date(5)) == [
            march_date(1),
            march_date(3),
            march_date(4),
        ]
        assert loader.catch_up(AUTH, march_date(5)) == []
        loaded = collect_sorted_rows(loader.warehouse.table(AUTH).read(), STAGED_DATE)
        assert loaded == [(march_date(day),) for day in (1, 1, 1, 3, 4)]


def test_maintenance_loads_auth_events_with_single_stage_scan(
    spark, data_root, monkeypatch
):
    catch_up, scans = Loader.catch_up, []

    def catch_up_auth_only(loader, topic, *args):
        if topic is AUTH:
            with recorded_plans() as plans:
                catch_up(loader, topic, *args)
            scans.extend(
                plan for plan in plans if "FileScan" in plan and "userId" in plan
            )

    monkeypatch.setattr(Loader, "catch_up", catch_up_auth_only)
    assert not stage_upkeep_to_core(spark, str(data_root / "sf0.001")).isEmpty()
    assert len(scans) == 1


def test_save_table_overwrites_previous_version_but_not_unrelated_files(
    spark, tmp_path
):
    save_table(spark.range(5), str(tmp_path / "table"))
    assert collect_sorted_rows(
        save_table(spark.range(1), str(tmp_path / "table")).read()
    ) == [(0,)]
    with pytest.raises(ValueError, match="not of this table"):
        save_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "table").is_dir()
