"""Tests for report boundary cases that rarely occur in sampled traffic. All input is synthetic."""

import datetime as dt
import re

import pytest

from playlytics.analytics import abuse, activity, audience, catalog, logins, traffic
from playlytics.quality.names import artist_spelling_variants
from playlytics.topics import AUTH, LISTENS, PAGE_VIEWS
from tests.support import (
    utc_timestamp,
    core,
    march_date,
    messages,
    get_physical_plan,
    collect_sorted_rows,
    staged,
)


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_keep_accents(
    spark,
):
    variants = ["Bé La", "Bé La", "BÉ\t la\n"]
    listens = core(
        spark, LISTENS, [{"artist": a} for a in [*variants, "Be La", "", " ", None]]
    )
    assert collect_sorted_rows(artist_spelling_variants(listens)) == [
        (variants[2], variants[0], 1, 3),
        (variants[0], variants[0], 2, 3),
    ]


def test_song_duration_mode_ignores_invalid_values_and_picks_shortest_on_tie(spark):
    durations = [200.0, 180.0, *[float("nan"), float("inf"), 0.0, None] * 2]
    listens = staged(
        spark, LISTENS, [{"artist": "", "song": "", "duration": d} for d in durations]
    )
    assert collect_sorted_rows(
        catalog.song_catalog(listens), "duration", "listens"
    ) == [(180.0, 10)]


def test_peak_concurrency_treats_listen_end_as_exclusive(spark):
    plays = [
        ("09:59", 60),
        ("09:59:30", 2**63 - 1),
        ("10:00", 5),
        ("10:00", 5),
        ("10:30", 0),
    ]
    plays += [("10:40", 1), ("10:40", 1), ("2030-01-01", 1)]
    listens = core(
        spark,
        LISTENS,
        [{"event_ts": utc_timestamp(t), "listen_duration": d} for t, d in plays],
    )
    assert collect_sorted_rows(
        activity.peak_concurrent_listens(listens), "peak_ts", "started", "peak"
    ) == [
        (utc_timestamp("09:59:30"), 2, 2),
        (utc_timestamp("10:00"), 4, 3),
        (utc_timestamp("2030-01-01"), 1, 2),
    ]


def test_funnel_requires_strictly_ordered_steps_within_one_week(spark):
    journeys = {
        1: ["10:00", "10:01", "2024-03-08 10:00"],
        2: ["10:00", "10:01", "2024-03-08 10:00:00.001"],
        3: ["10:00", "10:00", "10:02"],
    }
    views = [
        {"userId": user_id, "ts": utc_timestamp(time), "page": page, "level": "free"}
        for user_id, times in journeys.items()
        for time, page in zip(times, ["Plans", "Checkout", "Upgraded"])
    ]
    funnel = audience.upgrade_funnel(staged(spark, PAGE_VIEWS, views))
    assert collect_sorted_rows(funnel) == [(march_date(1), 3, 2, 1, 1 / 3)]


def test_login_matches_first_listen_within_inclusive_30_minute_window(spark):
    times = ["10:09:59.999", "10:10", "10:40"]
    attempts = staged(
        spark,
        AUTH,
        [{"userId": 1, "success": True, "ts": utc_timestamp(t)} for t in times],
    )
    listens = [
        {"userId": 1, "ts": utc_timestamp("10:40"), "artist": artist}
        for artist in (None, "B", "A")
    ]
    result_df = logins.login_to_first_listen(attempts, staged(spark, LISTENS, listens))
    assert collect_sorted_rows(result_df, "wait_ms", "artist") == [
        (0, "A"),
        (1_800_000, "A"),
        (None, None),
    ]


def test_login_to_first_listen_partitions_skewed_period_by_second(spark):
    def create_events(offsets_ms: range) -> list[dict]:
        times = (
            utc_timestamp("10:00") + dt.timedelta(milliseconds=offset)
            for offset in offsets_ms
        )
        return [{"userId": 1, "success": True, "ts": time} for time in times]

    login_offsets = range(0, 150_000, 350)
    listen_offsets = range(0, 140_001, 700)
    result_df = logins.login_to_first_listen(
        staged(spark, AUTH, create_events(login_offsets)),
        staged(spark, LISTENS, create_events(listen_offsets)),
    )
    waits = [wait for _, wait in collect_sorted_rows(result_df, "login_ts", "wait_ms")]
    assert waits == [
        -offset % 700 if offset <= listen_offsets[-1] else None
        for offset in login_offsets
    ]
    assert re.search(
        r"windowspecdefinition\(userId\S+ period\S+ second",
        get_physical_plan(result_df),
    )


@pytest.mark.parametrize(
    ("success_at", "got_in"),
    [
        ("09:59:59.999", False),
        ("10:00", True),
        ("10:25", True),
        ("10:25:00.001", False),
    ],
)
def test_failed_login_burst_allows_gaps_of_exactly_five_minutes(
    spark, success_at, got_in
):
    times = ["10:00", "10:05", "10:05", "10:10", "10:15", "10:20", "10:25:00.001"]
    attempts = [
        {"ts": utc_timestamp(time), "success": False, "sessionId": n}
        for n, time in enumerate(times)
    ]
    attempts.append({"ts": utc_timestamp(success_at), "success": True, "sessionId": 99})
    bursts = logins.failed_login_bursts(
        staged(spark, AUTH, [a | {"userId": 1} for a in attempts])
    )
    assert collect_sorted_rows(bursts) == [
        (1, utc_timestamp("10:00"), utc_timestamp("10:20"), 5, 6, got_in)
    ]


def test_impossible_travel_uses_arrival_date_and_handles_antipodal_points(spark):
    locations = [
        ("23:45", 10, 20),
        ("2024-03-02 00:15", -10, -160),
        ("2024-03-02 00:46", 10, 20),
    ]
    locations.append(("2024-03-02 00:47", 120, 40))
    views = [
        {"userId": 1, "ts": utc_timestamp(t), "lat": lat, "lon": lon}
        for t, lat, lon in locations
    ]
    result_df = abuse.detect_impossible_travel(staged(spark, PAGE_VIEWS, views))
    assert collect_sorted_rows(result_df, "t_date", "jumps", "max_km") == [
        (march_date(2), 1, pytest.approx(20015.087))
    ]


def test_client_usage_parses_malformed_user_agents(spark):
    user_agents = [
        '" Tune/1 ( Phone ; OS 3)"',
        "TUNE/2 (PHONE)",
        "Bare",
        "/1 (open",
        "x()",
        "",
        None,
    ]
    usage = traffic.client_usage(
        staged(spark, PAGE_VIEWS, [{"userAgent": a} for a in user_agents])
    )
    assert collect_sorted_rows(usage, "app", "device", "page_views") == [
        ("bare", None, 1),
        ("tune", "phone", 2),
        ("x()", None, 1),
        (None, "open", 1),
        (None, None, 2),
    ]
