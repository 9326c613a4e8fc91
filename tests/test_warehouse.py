"""Tests for warehouse file format migration and re-registering tables and views in a later job."""

import pytest

from playlytics.plans.catalog import publish, reopen, unpublish
from playlytics.plans.load import Loader
from playlytics.plans.migration import migrate, verify_copy
from playlytics.sources.warehouse import CoreTable, Warehouse
from playlytics.topics import LISTENS
from tests.support import (
    utc_timestamp,
    core,
    get_file_mtimes,
    march_date,
    recorded_plans,
    collect_sorted_rows,
    staged,
)


@pytest.fixture
def source(spark) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.table(LISTENS).create_or_replace(
        core(spark, LISTENS, [{}, {}, {"event_ts": None}])
    )
    return warehouse


def load_second_day(warehouse: Warehouse) -> bool:
    listens = staged(
        warehouse.spark, LISTENS, [{"ts": utc_timestamp("2024-03-02"), "duration": 9.0}]
    )
    return (
        Loader(lambda topic: listens, warehouse).load_day(LISTENS, march_date(2)).loaded
    )


def test_migration_resumes_after_failed_verification_and_later_loads_use_orc(
    spark, source, monkeypatch
):
    target = Warehouse.scratch(spark, file_format="orc")
    create_or_replace = CoreTable.create_or_replace
    mtimes_before = get_file_mtimes(source.root)
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup, match="1 of 3"):
        patch.setattr(
            CoreTable,
            "create_or_replace",
            lambda table, df: create_or_replace(table, df.distinct()),
        )
        migrate(source, target)
    migrate(source, target)
    assert collect_sorted_rows(target.table(LISTENS).read()) == collect_sorted_rows(
        source.table(LISTENS).read()
    )
    assert [load_second_day(Warehouse.open(spark, target.root)) for _ in range(2)] == [
        True,
        False,
    ]
    migrate(source, target)

    songs = spark.table(publish(target, f"{target.database}_marts")["v_top_songs"])
    assert collect_sorted_rows(songs, "t_date", "streams") == [
        (march_date(1), 2),
        (march_date(2), 1),
        (None, 1),
    ]
    assert get_file_mtimes(target.root, "*.orc") and not get_file_mtimes(
        target.root, "*.parquet"
    )
    assert get_file_mtimes(source.root) == mtimes_before
    with pytest.raises(ValueError, match="already holds"):
        migrate(target, source)


def test_migration_copies_partitions_without_shuffle(spark, source):
    mismatched_event = {
        "ts": utc_timestamp("10:00"),
        "year": 2024,
        "month": 3,
        "day": 2,
    }
    listens = staged(
        spark,
        LISTENS,
        [mismatched_event, mismatched_event, mismatched_event | {"ts": None}],
    )
    Loader(lambda topic: listens, source).load_day(LISTENS, march_date(2))
    target = Warehouse.scratch(spark, file_format="orc")
    with recorded_plans() as plans:
        migrate(source, target)
    assert not any("hashpartitioning" in plan for plan in plans)
    assert collect_sorted_rows(target.table(LISTENS).read()) == collect_sorted_rows(
        source.table(LISTENS).read()
    )
    assert (
        len(get_file_mtimes(target.root, "*.orc"))
        == len(get_file_mtimes(source.root, "*.parquet"))
        == 4
    )


def test_verify_copy_detects_single_changed_value(spark):
    with pytest.raises(ValueError, match="in 2 distinct rows"):
        verify_copy(
            core(spark, LISTENS, [{"city": None}]), core(spark, LISTENS, [{"city": ""}])
        )


@pytest.mark.parametrize(
    ("original", "copy"),
    [
        ([{}], []),
        ([{}], [{}] * 3),
        ([{"sk": "a"}] * 2, [{"sk": "b"}] * 2),
        (
            [{"sk": "a"}, {"sk": "a"}, {"sk": None}],
            [{"sk": "a"}, {"sk": None}, {"sk": None}],
        ),
        ([{"artist": "a"}], [{"song": "a"}]),
        ([{"artist": "ab", "song": "c"}], [{"artist": "a", "song": "bc"}]),
        (
            [{"sk": "a", "city": "x"}, {"sk": "b"}],
            [{"sk": "a"}, {"sk": "b", "city": "x"}],
        ),
        ([{}], [{"event_ts": utc_timestamp("12:00:00.000001")}]),
    ],
)
def test_verify_copy_detects_missing_duplicated_and_misplaced_values(
    spark, original, copy
):
    with pytest.raises(ValueError, match="differs from the original"):
        verify_copy(core(spark, LISTENS, original), core(spark, LISTENS, copy))


@pytest.mark.parametrize(
    "rows", [[], [{}, {}, dict.fromkeys(LISTENS.core_schema.names)]]
)
def test_verify_copy_accepts_matching_copy_without_shuffling_rows(spark, rows):
    original = core(spark, LISTENS, rows)
    copy = core(spark, LISTENS, reversed(rows))
    with recorded_plans() as plans:
        verify_copy(original, copy.select(*reversed(copy.columns)))
    assert len(plans) == 1
    assert "hashpartitioning" not in plans[0]


def test_reopen_registers_tables_views_and_new_partitions_without_modifying_files(
    spark, source
):
    with pytest.raises(FileNotFoundError):
        reopen(spark, source.root)
    published_names = publish(source, f"{source.database}_marts")
    load_second_day(source)
    unpublish(source, published_names)
    assert not any(map(spark.catalog.tableExists, published_names.values()))
    mtimes_before = get_file_mtimes(source.root)
    assert reopen(spark, source.root) == reopen(spark, source.root) == published_names
    assert [spark.table(name).count() for name in published_names.values()] == [
        4,
        0,
        0,
        3,
        3,
        3,
        3,
        3,
    ]
    assert get_file_mtimes(source.root) == mtimes_before
