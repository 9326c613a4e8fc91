"""Tests for decoding raw messages. The malformed payloads are synthetic test data."""

import json
import random

import pytest
from pyspark.sql.functions import col

from playlytics.functions.utc import MAX_EPOCH_MILLIS
from playlytics.operators.decode import decode, to_staged
from playlytics.topics import AUTH, LISTENS, PAGE_VIEWS, topic_named
from tests.support import (
    utc_timestamp,
    messages,
    epoch_millis,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("topic", "fields"), [(LISTENS, 19), (PAGE_VIEWS, 22), (AUTH, 16)]
)
def test_staged_rows_have_the_declared_schema(spark, topic, fields):
    assert len(topic.event_schema) == fields
    assert to_staged(messages(spark, [{}]), topic).schema == topic.stage_schema
    assert topic_named(topic.name) is topic


def test_rejects_unknown_topic():
    with pytest.raises(ValueError, match="unknown topic"):
        topic_named("listens")


def test_date_partition_is_derived_from_utc_event_time(spark):
    leap_day_end = epoch_millis("2024-02-29 23:59:59.999")
    staged_df = to_staged(
        messages(spark, [{"ts": leap_day_end}, {"ts": leap_day_end + 1}]), AUTH
    )
    assert collect_sorted_rows(staged_df, "ts", "year", "month", "day") == [
        (utc_timestamp("2024-02-29 23:59:59.999"), 2024, 2, 29),
        (utc_timestamp("2024-03-01 00:00"), 2024, 3, 1),
    ]


def test_out_of_range_or_wrong_type_timestamp_is_null(spark):
    timestamps = [
        0,
        MAX_EPOCH_MILLIS,
        -1,
        MAX_EPOCH_MILLIS + 1,
        2**63 - 1,
        10**30,
        1.0,
        "1",
        True,
        [1],
    ]
    staged_df = to_staged(messages(spark, [{"ts": ts} for ts in timestamps]), AUTH)
    assert collect_sorted_rows(staged_df, "year") == [(1970,), (9999,)] + [(None,)] * 8


def test_type_mismatch_nulls_only_the_affected_field(spark):
    event = {
        "userId": "",
        "status": "200",
        "itemInSession": 1.5,
        "lon": "NaN",
        "lat": {"x": 1},
    }
    event |= {
        "Page": "Home",
        "unknown": [{"city": "Inner"}],
        "duration": 7,
        "city": " Oslo\n",
    }
    (row,) = decode(messages(spark, [event]), PAGE_VIEWS).toArrow().to_pylist()
    assert {name: value for name, value in row.items() if value is not None} == {
        "duration": 7.0,
        "city": " Oslo\n",
    }


def test_zip_preserves_leading_zeros_and_accepts_numbers(spark):
    decoded_df = decode(messages(spark, [{"zip": "02134"}, {"zip": 9082}]), AUTH)
    assert collect_sorted_rows(decoded_df, "zip") == [("02134",), ("9082",)]


def test_success_accepts_only_json_booleans(spark):
    decoded_df = decode(
        messages(spark, [{"success": v} for v in (True, False, "true", 1)]), AUTH
    )
    assert collect_sorted_rows(decoded_df, "success") == [
        (False,),
        (True,),
        (None,),
        (None,),
    ]


def test_only_listens_fall_back_to_the_lower_case_session_key(spark):
    events = [
        {"sessionid": 1},
        {"sessionId": 2, "sessionid": 9},
        {"sessionId": "x", "sessionid": 3},
    ]
    assert collect_sorted_rows(
        decode(messages(spark, events), LISTENS), "sessionId"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(decode(messages(spark, events), AUTH), "sessionId") == [
        (2,),
        (None,),
        (None,),
    ]


def test_malformed_or_non_object_payload_yields_all_null_row(spark):
    valid_json = json.dumps(
        {"ts": 1, "userId": "x", "city": "Oslo", "tags": [1, {"a": 2}]}
    ).encode()
    payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"17",
        b'"ping"',
        b'[{"ts":1}]',
        b"\x80\xff\x00",
    ]
    payloads += [
        b'{"city":"bad\\q,"ts":1}',
        *(valid_json[:end] for end in range(len(valid_json))),
    ]
    assert collect_sorted_rows(to_staged(messages(spark, payloads), AUTH)) == [
        (None,) * 19
    ] * len(payloads)


def test_decoding_corrupted_messages_matches_strict_json_parser(spark):
    rng = random.Random(0)
    valid_json = json.dumps(
        {"city": "a\\b", "zip": "1", "more": {"x": [1, "y"]}, "userId": 25}
    )

    def make_corrupted_json() -> str:
        position = rng.randrange(len(valid_json))
        inserted = rng.choice(["", *'"\\{[],:.-x \n'])
        return (
            valid_json[:position] + inserted + valid_json[position + rng.randrange(3) :]
        )

    def parse_user_id(text: str) -> int | None:
        try:
            event, _ = json.JSONDecoder().raw_decode(text.lstrip())
        except ValueError:
            return None
        user_id = event.get("userId") if isinstance(event, dict) else None
        return user_id if isinstance(user_id, int) else None

    texts = [make_corrupted_json() for _ in range(2000)]
    decoded_df = decode(
        messages(spark, map(str.encode, texts)), AUTH, keep=["msg_offset"]
    )
    assert collect_sorted_rows(decoded_df, "msg_offset", "userId") == list(
        enumerate(map(parse_user_id, texts))
    )


def test_filtering_on_fields_does_not_reparse_json(spark):
    raw_df = spark.range(1).select(col("id").cast("string").alias("value"))
    assert get_physical_plan(decode(raw_df, LISTENS).dropna()).count("from_json") == 1
