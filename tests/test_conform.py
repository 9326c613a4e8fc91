"""Tests for conforming staged events to the warehouse schema."""

import uuid

import pytest
from pyspark.sql.functions import col, lit

from playlytics.operators.conform import (
    conform,
    core_auth,
    core_listens,
    core_page_views,
)
from playlytics.sources.dataset import Dataset
from playlytics.topics import AUTH, EVENT_DATE, LISTENS, PAGE_VIEWS, STAGED_DATE, TOPICS
from tests.support import (
    assert_results_equal,
    utc_timestamp,
    epoch_millis,
    collect_sorted_rows,
    run_sql,
    staged,
)


def make_listen_event(song: str, event_time: str, **fields) -> dict:
    return {
        "song": song,
        "ts": utc_timestamp(event_time),
        "userId": 1,
        "sessionId": 1,
        "duration": 200.9,
    } | fields


def compute_listen_durations(spark, *listens: dict) -> dict:
    return dict(
        collect_sorted_rows(
            core_listens(staged(spark, LISTENS, listens)), "song", "listen_duration"
        )
    )


def test_next_listen_in_session_truncates_listen_duration(spark):
    durations = compute_listen_durations(
        spark,
        make_listen_event("a", "10:00"),
        make_listen_event("b", "10:00:30.999"),
        make_listen_event("c", "11:00"),
    )
    assert durations == {"a": 30, "b": 200, "c": 200}


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({}, {"userId": 2}),
        ({}, {"sessionId": 2}),
        ({}, {"ts": utc_timestamp("2024-03-02 00:00")}),
        ({}, {"ts": None, "year": 2024, "month": 3, "day": 1}),
        ({"userId": None}, {"userId": None}),
        ({"sessionId": None}, {"sessionId": None}),
    ],
)
def test_listens_keep_full_duration_unless_in_same_session_and_day(
    spark, first, second
):
    listens = make_listen_event("a", "23:59", **first), make_listen_event(
        "b", "23:59", **second
    )
    assert compute_listen_durations(spark, *listens) == {"a": 200, "b": 200}


def test_only_last_listen_gets_duration_when_timestamps_tie(spark):
    durations = compute_listen_durations(
        spark,
        make_listen_event("a", "10:00", itemInSession=None),
        make_listen_event("b", "10:00", itemInSession=2),
        make_listen_event("c", "10:00", itemInSession=1, duration=None),
    )
    assert durations == {"a": 200, "b": 0, "c": None}


def test_durations_are_floored_or_null(spark):
    durations = [2.7, -0.5, float("nan"), float("inf"), -float("inf"), 2.0**63, None]
    page_views_df = core_page_views(
        staged(spark, PAGE_VIEWS, [{"duration": d} for d in durations])
    )
    assert (
        collect_sorted_rows(page_views_df, "duration") == [(-1,), (2,)] + [(None,)] * 5
    )


def test_uses_measured_listen_duration_and_custom_username(spark):
    events_df = staged(spark, LISTENS, [make_listen_event("a", "10:00")]).withColumn(
        "listen_duration", lit(12)
    )
    conformed_df = core_listens(events_df, username=col("userId"))
    assert collect_sorted_rows(
        conformed_df, "listen_duration", "song_duration", "username"
    ) == [(12, 200, "1")]


def test_username_concatenates_non_null_names(spark):
    names = [("Ada", "Low"), ("Ada", None), (None, "Low"), ("", "Low"), (None, None)]
    events_df = staged(
        spark,
        PAGE_VIEWS,
        [{"firstName": first, "lastName": last} for first, last in names],
    )
    expected = [" Low", "Ada", "Ada Low", "Low", None]
    assert collect_sorted_rows(core_page_views(events_df), "username") == [
        (name,) for name in expected
    ]


def test_auth_uses_event_time_as_registration_ts_and_has_null_artist(spark):
    events_df = staged(
        spark,
        AUTH,
        [{"ts": utc_timestamp("10:00"), "registration": epoch_millis("2020-01-01")}],
    )
    assert collect_sorted_rows(core_auth(events_df), "registration_ts", "artist") == [
        (utc_timestamp("10:00"), None)
    ]


@pytest.mark.parametrize("topic", TOPICS)
@pytest.mark.parametrize("dataset", ["usual", "hostile"])
def test_conform_matches_reference_sql_with_unique_surrogate_keys(
    spark, request, dataset, topic
):
    data_dir = request.getfixturevalue(dataset)
    conformed_df = conform(Dataset(spark, data_dir).staged(topic), topic)
    assert conformed_df.columns == [*topic.core_schema.names, EVENT_DATE, STAGED_DATE]
    date_columns = (
        f"timezone('UTC', {topic.time_column})::DATE AS event_date, staged_date"
    )
    statement = f"SELECT * EXCLUDE (staged_date), {date_columns} FROM conformed_{topic.short_name}"
    expected = run_sql(data_dir, statement)
    assert_results_equal(conformed_df.drop("sk"), expected)
    assert len(
        {uuid.UUID(key) for (key,) in collect_sorted_rows(conformed_df, "sk")}
    ) == len(expected)


@pytest.mark.parametrize("dataset", ["usual", "hostile", "empty"])
def test_partitioning_listens_by_day_does_not_change_results(spark, request, dataset):
    listens_df = Dataset(spark, request.getfixturevalue(dataset)).staged(LISTENS)
    partitioned_df = conform(listens_df, LISTENS, by_day=True)
    expected_df = conform(listens_df, LISTENS)
    assert_results_equal(partitioned_df.drop("sk"), expected_df.drop("sk").toArrow())
    assert len(set(collect_sorted_rows(partitioned_df, "sk"))) == listens_df.count()
