"""Test loads guarded by a high-water mark: reruns, older days, late-arriving rows and crashes."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from playlytics.marts.views import publish_views
from playlytics.operators.conform import filter_day, filter_period
from playlytics.plans import queries
from playlytics.plans.load import Loader
from playlytics.sources.dataset import Dataset
from playlytics.sources.stage import Stage
from playlytics.sources.warehouse import CoreTable, Warehouse
from playlytics.topics import AUTH, EVENT_DATE, LISTENS, PAGE_VIEWS, STAGED_DATE
from tests.support import (
    assert_results_equal,
    utc_timestamp,
    core,
    get_file_mtimes,
    march_date,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
    staged,
)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


def make_events_for_days(*days: int) -> list[dict]:
    return [{"ts": utc_timestamp(f"{march_date(day)} 10:00")} for day in days]


def make_loader(warehouse: Warehouse, events: list[dict]) -> Loader:
    return Loader(lambda topic: staged(warehouse.spark, topic, events), warehouse)


def count_rows_by_day(warehouse: Warehouse, topic=AUTH) -> dict[int, int]:
    """Count the rows in the topic's catalog table by day of the month."""
    table_df = warehouse.spark.table(warehouse.table(topic).name)
    return Counter(
        event_date.day for (event_date,) in collect_sorted_rows(table_df, EVENT_DATE)
    )


def inject_partial_write_failure(monkeypatch, select_subset):
    """Make the next write store only ``select_subset(rows)`` and then fail."""
    original_write_days = CoreTable.write_days

    def write_subset_and_fail(table, rows, days):
        monkeypatch.undo()
        original_write_days(table, select_subset(rows), days)
        raise OSError("lost the cluster")

    monkeypatch.setattr(CoreTable, "write_days", write_subset_and_fail)


def test_loads_only_days_after_high_water_mark(warehouse):
    loader = make_loader(warehouse, make_events_for_days(1, 2, 2, 3))
    days = ["02.03.2024", "02.03.2024", "01.03.2024", "03.03.2024"]
    results = [loader.load_day("auth_events", day) for day in days]
    assert [(r.mark_before, r.loaded, r.rows_added) for r in results] == [
        (None, True, 2),
        (march_date(2), False, 0),
        (march_date(2), False, 0),
        (march_date(2), True, 1),
    ]
    assert count_rows_by_day(warehouse) == {2: 2, 3: 1}


@pytest.mark.parametrize(
    ("topic", "day"),
    [
        ("logins", "01.03.2024"),
        ("auth_events", "2024-03-01"),
        ("auth_events", "30.02.2024"),
    ],
)
def test_rejects_invalid_arguments(warehouse, topic, day):
    with pytest.raises(ValueError):
        make_loader(warehouse, []).load_day(topic, day)


def test_load_from_missing_stage_fails(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing was ever staged"):
        Loader(Stage(spark, str(tmp_path)).read, warehouse).load_day(
            AUTH, march_date(1)
        )


def test_empty_day_and_undated_rows_do_not_advance_high_water_mark(spark, warehouse):
    warehouse.table(AUTH).create_or_replace(
        core(spark, AUTH, [{"registration_ts": None}])
    )
    loader = make_loader(warehouse, make_events_for_days(1))
    assert loader.load_day(AUTH, march_date(5)).rows_added == 0
    assert loader.load_day(AUTH, march_date(1)).rows_added == 1
    assert warehouse.table(AUTH).read().count() == 2


def test_high_water_mark_uses_event_time_over_partition_date(warehouse):
    null_ts_event = {"ts": None, "year": 2024, "month": 3, "day": 4}
    make_loader(warehouse, [*make_events_for_days(1), null_ts_event]).catch_up(
        AUTH, march_date(9)
    )
    assert warehouse.table(AUTH).high_water_mark() == march_date(1)


def test_views_use_event_date_and_reloads_use_staged_date(spark, warehouse):
    listen = {"year": 2024, "month": 3, "day": 2, "duration": 100.0, "firstName": "Ada"}
    events = [listen | {"ts": utc_timestamp("10:00"), "day": 1}, listen | {"ts": None}]
    events += [listen | event for event in make_events_for_days(1, 2)]
    loader = make_loader(warehouse, events)
    assert [
        loader.load_day(LISTENS, march_date(day)).rows_added for day in (1, 2, 2)
    ] == [1, 3, 0]
    assert loader.load_day(LISTENS, march_date(2), reload=True).rows_added == 3
    views = publish_views(spark, warehouse.table(LISTENS).name, warehouse.database)
    for view, qualified_name in views.items():
        rows = [
            (day, count)
            for day, *_, count in collect_sorted_rows(spark.table(qualified_name))
        ]
        assert rows == [
            (march_date(1), 1 if view == "v_users" else 2),
            (march_date(2), 1),
            (None, 1),
        ]
    assert collect_sorted_rows(spark.table(views["v_streams_permutation"]))[-1] == (
        None,
        None,
        1,
    )

    del events[1:3]
    loader.load_day(LISTENS, march_date(2), reload=True)
    assert count_rows_by_day(warehouse, LISTENS) == {1: 1, 2: 1}


def test_deployment_high_water_marks_read_only_latest_partition(spark, tmp_path):
    deployed_warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}"
    )
    make_loader(deployed_warehouse, make_events_for_days(1, 2)).catch_up(
        AUTH, march_date(2)
    )
    for topic in (AUTH, LISTENS, PAGE_VIEWS):
        stage = Stage(spark, str(tmp_path / "stage"))
        stage.folder(topic).overwrite(staged(spark, topic, make_events_for_days(2)))
    (older_day_file,) = tmp_path.rglob("event_date=2024-03-01/*/*.parquet")
    # Corrupt the file on purpose so that any attempt to read it fails.
    older_day_file.write_bytes(b"not parquet")
    assert collect_sorted_rows(queries.high_water_marks(spark, str(tmp_path)))[0] == (
        AUTH.name,
        march_date(2),
    )
    backlog_df = queries.load_backlog(spark, str(tmp_path))
    assert collect_sorted_rows(backlog_df, "should_load") == [
        (False,),
        (True,),
        (True,),
    ]


def test_period_filter_is_pushed_down_on_unpartitioned_table(spark, hostile):
    events_df = Dataset(spark, hostile).staged(AUTH)
    period_df = filter_period(events_df, dt.date(2024, 2, 29), march_date(3))
    predicate = "year = 2024 AND 100 * month + day BETWEEN 229 AND 303"
    assert_results_equal(
        period_df, run_sql(hostile, f"SELECT * FROM stage_auth WHERE {predicate}")
    )
    assert "GreaterThanOrEqual(year,2024)" in get_physical_plan(period_df)


def test_interrupted_daily_load_is_completed_exactly_once(warehouse, monkeypatch):
    loader = make_loader(warehouse, make_events_for_days(1, 1, 1, 2))
    inject_partial_write_failure(monkeypatch, lambda df: df.limit(1))
    with pytest.raises(OSError):
        loader.load_day(AUTH, march_date(1))
    assert loader.load_day(AUTH, march_date(2)).loaded
    assert [loader.load_day(AUTH, march_date(1)).loaded for _ in range(2)] == [
        True,
        False,
    ]
    assert count_rows_by_day(warehouse) == {1: 3, 2: 1}


def test_interrupted_catch_up_backfills_days_before_high_water_mark(
    warehouse, monkeypatch
):
    loader = make_loader(warehouse, make_events_for_days(1, 2, 2, 4, 9))
    inject_partial_write_failure(
        monkeypatch, lambda df: df.filter(col(EVENT_DATE) == march_date(4))
    )
    with pytest.raises(OSError):
        loader.catch_up(AUTH, march_date(5))
    assert loader.catch_up(AUTH, march_date(5)) == [
        march_date(1),
        march_date(2),
        march_date(4),
    ]
    assert loader.catch_up(AUTH, march_date(5)) == []
    assert count_rows_by_day(warehouse) == {1: 1, 2: 2, 4: 1}


def test_late_arriving_rows_require_partition_reload(warehouse):
    session = {"userId": 1, "sessionId": 1, "duration": 200.0}
    events = [session | event for event in make_events_for_days(1, 2)]
    loader = make_loader(warehouse, events)
    table = warehouse.table(LISTENS)
    loader.catch_up(LISTENS, march_date(2))
    second_day_rows = collect_sorted_rows(table.read_day(march_date(2)))

    events.append(session | {"ts": utc_timestamp("10:00:20")})
    assert not loader.load_day(LISTENS, march_date(1)).loaded
    assert loader.reload_late_days(LISTENS, march_date(1), march_date(2)) == [
        march_date(1)
    ]
    assert loader.reload_late_days(LISTENS, march_date(1), march_date(2)) == []
    assert collect_sorted_rows(table.read_day(march_date(1)), "listen_duration") == [
        (20,),
        (200,),
    ]
    assert collect_sorted_rows(table.read_day(march_date(2))) == second_day_rows


def test_listens_catch_up_uses_one_shuffle_and_writes_evenly_sized_files(warehouse):
    base_events = make_events_for_days(*[1] * 1400, *[2, 3] * 100)
    events = [
        event | {"userId": n // 2, "sessionId": 1}
        for n, event in enumerate(base_events)
    ]
    with recorded_plans() as plans:
        make_loader(warehouse, events).catch_up(LISTENS, march_date(3))
    (load_plan,) = (plan for plan in plans if "Window" in plan)
    assert load_plan.count("- Exchange") == 1
    assert count_rows_by_day(warehouse, LISTENS) == {1: 1400, 2: 100, 3: 100}
    rows_per_file = Counter(
        collect_sorted_rows(warehouse.table(LISTENS).read().select(input_file_name()))
    )
    assert len(rows_per_file) <= 18
    assert max(rows_per_file.values()) < 200


@pytest.mark.parametrize(
    ("topic", "all_fields"), [(AUTH, False), (LISTENS, False), (AUTH, True)]
)
def test_load_without_sessions_writes_one_file_per_day(spark, topic, all_fields):
    warehouse = Warehouse.scratch(spark, all_fields=all_fields)
    events_df = staged(spark, topic, make_events_for_days(1, 2) * 8).withColumn(
        "listen_duration", lit(1)
    )
    Loader(lambda topic: events_df, warehouse).catch_up(topic, march_date(2))
    assert len(get_file_mtimes(warehouse.root, "*.parquet")) == 2


def test_day_expired_from_stage_is_overwritten_only_by_explicit_reload(warehouse):
    make_loader(warehouse, make_events_for_days(1, 1, 1, 2)).catch_up(
        AUTH, march_date(2)
    )
    loader_after_expiry = make_loader(warehouse, make_events_for_days(1))
    assert (
        loader_after_expiry.reload_late_days(AUTH, march_date(1), march_date(2)) == []
    )
    assert loader_after_expiry.load_day(AUTH, march_date(1), reload=True).loaded
    assert count_rows_by_day(warehouse) == {1: 1, 2: 1}


def test_topic_failure_fails_daily_job_but_other_topics_still_load(spark, warehouse):
    def read_staged(topic):
        if topic is LISTENS:
            raise OSError("stage unreachable")
        return staged(spark, topic, make_events_for_days(1, 2))

    with pytest.raises(ExceptionGroup, match="1 of 3"):
        Loader(read_staged, warehouse).load_previous_day(march_date(2))
    assert (
        count_rows_by_day(warehouse, AUTH)
        == count_rows_by_day(warehouse, PAGE_VIEWS)
        == {1: 1}
    )


def test_replacing_table_drops_existing_partitions(spark, warehouse):
    table = warehouse.table(AUTH)
    make_loader(warehouse, make_events_for_days(5)).load_day(AUTH, march_date(5))
    table.create_or_replace(core(spark, AUTH, [{}, {}]))
    assert count_rows_by_day(warehouse) == {1: 2}
    table.create_or_replace()
    assert count_rows_by_day(warehouse) == {}
    assert (
        spark.table(table.name).drop(EVENT_DATE, STAGED_DATE).schema == AUTH.core_schema
    )


def test_two_warehouses_cannot_share_a_database(spark, warehouse, tmp_path):
    warehouse.table(AUTH).register()
    with pytest.raises(ValueError, match="use another database"):
        Warehouse(spark, str(tmp_path), warehouse.database).table(AUTH).register()


def test_filter_day_prunes_other_partitions(spark, tmp_path):
    stage = Stage(spark, str(tmp_path))
    stage.folder(AUTH).overwrite(staged(spark, AUTH, make_events_for_days(1, 2)))
    (other_day_file,) = tmp_path.rglob("day=2/*.parquet")
    # Corrupt the file on purpose so that any attempt to read it fails.
    other_day_file.write_bytes(b"not parquet")
    day_df = filter_day(stage.read(AUTH), march_date(1))
    assert collect_sorted_rows(day_df, "day") == [(1,)]
    assert "DataFilters: []" in get_physical_plan(day_df)


@pytest.mark.parametrize(
    ("query", "topic"),
    [
        (queries.load_listens_day, LISTENS),
        (queries.load_page_views_day, PAGE_VIEWS),
        (queries.load_auth_day, AUTH),
    ],
)
@pytest.mark.parametrize("dataset", ["usual", "hostile", "empty"])
def test_daily_load_returns_conformed_rows(spark, request, dataset, query, topic):
    data_dir = request.getfixturevalue(dataset)
    loaded_df = query(spark, data_dir)
    expected = run_sql(
        data_dir,
        f"SELECT * EXCLUDE (staged_date) FROM conformed_{topic.short_name} "
        f"WHERE staged_date = '{dt.date(2024, 2, 29)}'",
    )
    assert loaded_df.schema == topic.core_schema
    assert_results_equal(loaded_df.drop("sk"), expected)
    assert len(
        {uuid.UUID(key) for (key,) in collect_sorted_rows(loaded_df, "sk")}
    ) == len(expected)


def test_daily_load_skips_already_loaded_day(spark, usual):
    assert queries.load_auth_day(spark, usual, "28.02.2024").isEmpty()


@pytest.mark.parametrize("dataset", ["usual", "hostile", "empty"])
def test_all_fields_load_stores_staged_rows_exactly_once(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    loaded_df = queries.load_day_all_fields(spark, data_dir)
    expected = run_sql(
        data_dir,
        "SELECT * EXCLUDE (year, month, day) RENAME (ts AS event_ts) FROM stage_page_views "
        "WHERE year = 2024 AND month = 3 AND day = 1",
    )
    assert_results_equal(loaded_df.drop("sk"), expected)
    assert len(
        {uuid.UUID(key) for (key,) in collect_sorted_rows(loaded_df, "sk")}
    ) == len(expected)
