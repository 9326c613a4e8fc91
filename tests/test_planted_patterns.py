"""Tests for estimates and models on small synthetic inputs with known results and edge cases."""

import datetime as dt
import random
from itertools import product

import pytest

from playlytics.analytics import abuse, estimates, traffic
from playlytics.models import churn, forecast, music_graph, segments, skips
from playlytics.topics import LISTENS, PAGE_VIEWS
from tests.support import utc_timestamp, core, march_date, collect_sorted_rows, staged

CUTOFF = march_date(22)

# Rows that every job must ignore: all null, or missing the required keys or timestamp.
STAGING_EDGE_CASES = [
    {},
    {"artist": "odd", "song": "odd"},
    {"ts": utc_timestamp("1970-01-01")},
]
CORE_EDGE_CASES = [
    {"sk": None, "event_ts": None, "listen_duration": None, "song_duration": 0}
]

GENRES = ["abcd", "wxyz"]


def timestamp_on_day(day: int, hour: float = 12) -> dt.datetime:
    return utc_timestamp("00:00") + dt.timedelta(days=day - 1, hours=hour)


def create_session_listens(spark, playlists):
    """Create staged listens with one session and account per playlist.

    Each letter is both artist and song. Every listen is duplicated, and edge-case rows are added.
    """
    listens = [
        {
            "sessionId": session_id,
            "userId": session_id,
            "ts": timestamp_on_day(1, position / 60),
            "artist": a,
            "song": a,
        }
        for session_id, playlist in enumerate(playlists)
        for position, a in enumerate(playlist)
    ]
    return staged(spark, LISTENS, listens * 2 + STAGING_EDGE_CASES)


@pytest.fixture
def playlists() -> list[list[str]]:
    """Return playlists that each contain three of the four artists in one genre."""
    rng = random.Random(0)
    return [rng.sample(genre, 3) for genre in GENRES * 30]


def test_pagerank_handles_dangling_and_isolated_nodes(spark):
    ranks_df = music_graph.song_pagerank(
        create_session_listens(spark, ["aab", "c"]), iterations=1
    )
    base_score = 0.05 + 0.85 * (2 / 3) / 3
    assert collect_sorted_rows(ranks_df, "song", "score") == [
        ("a", pytest.approx(base_score)),
        ("b", pytest.approx(base_score + 0.85 / 3)),
        ("c", pytest.approx(base_score)),
    ]


def test_pagerank_without_dangling_nodes_keeps_song_with_no_incoming_edges(spark):
    scores = dict(
        collect_sorted_rows(
            music_graph.song_pagerank(create_session_listens(spark, ["abcb"]), 2),
            "song",
            "score",
        )
    )
    assert scores["a"] == pytest.approx(0.05)
    assert sum(scores.values()) == pytest.approx(1)


def test_artist_communities_match_genres(spark, playlists):
    actual = collect_sorted_rows(
        music_graph.artist_communities(
            create_session_listens(spark, [*playlists, "am"])
        )
    )
    assert [(row[0], row[2]) for row in actual] == [
        (a, g[0]) for g in GENRES for a in g
    ]


def test_listener_similarity_requires_at_least_five_songs(spark):
    listens = create_session_listens(
        spark, ["abcde", "abcdef", "abcd", "abcd", "abcxyz"]
    )
    assert collect_sorted_rows(abuse.find_similar_listeners(listens)) == [
        (0, 1, 5, 5 / 6)
    ]


def test_upgrade_probability_matches_observed_page_transitions(spark):
    journeys = [["Plans", "Upgraded", "Home"], ["Plans"], ["Help", None, "Plans"]]
    views = [
        {"sessionId": session_id, "ts": timestamp_on_day(1, position), "page": page}
        for session_id, journey in enumerate(journeys)
        for position, page in enumerate(journey)
    ]
    result_df = traffic.page_upgrade_probability(
        staged(spark, PAGE_VIEWS, views * 2 + STAGING_EDGE_CASES)
    )
    one_third = pytest.approx(1 / 3)
    expected = [
        ("Help", 1, one_third),
        ("Home", 1, 0),
        ("Plans", 3, one_third),
        ("Upgraded", 1, 1),
    ]
    assert collect_sorted_rows(result_df) == expected


def test_churn_is_predicted_for_one_time_users_but_not_daily_users(spark):
    daily_user_events = [
        {"userId": n, "ts": timestamp_on_day(day)}
        for n in range(10)
        for day in range(1, 29)
    ]
    one_time_user_events = [
        {"userId": 100 + day, "ts": timestamp_on_day(day), "level": None}
        for day in range(1, 22)
    ]
    listens = staged(
        spark, LISTENS, daily_user_events + one_time_user_events + STAGING_EDGE_CASES
    )
    actual = collect_sorted_rows(
        churn.predict_churn(listens, CUTOFF), "churned", "probability"
    )
    labels_and_predictions = [
        (churned, probability > 0.5) for churned, probability in actual
    ]
    assert labels_and_predictions == [(False, False)] * 10 + [(True, True)] * 14


def test_unseen_listener_scores_between_low_and_high_skip_rate_listeners(spark):
    duration_by_user = {"patient": 100, "restless": 30}
    train_rows = [
        {"username": name, "listen_duration": duration}
        for name, duration in duration_by_user.items()
    ] * 20
    holdout_rows = [
        {"username": name, "event_ts": timestamp_on_day(22, 0)}
        for name in [*duration_by_user, "new", None]
    ]
    predictions_df = skips.predict_skips(
        core(spark, LISTENS, train_rows + holdout_rows + CORE_EDGE_CASES), CUTOFF
    )
    skip_prob = dict(collect_sorted_rows(predictions_df, "username", "probability"))
    assert (
        skip_prob["patient"]
        < skip_prob["new"]
        == skip_prob[None]
        == 0.5
        < skip_prob["restless"]
    )


def test_four_time_of_day_patterns_produce_four_segments(spark):
    listens = [
        {
            "username": f"{peak_hour}-{user_index}",
            "event_ts": timestamp_on_day(1, listen_hour),
        }
        for peak_hour, user_index in product([0, 7.99, 8, 20], range(5))
        for listen_hour in [peak_hour] * (5 + user_index) + [13]
    ]
    actual = collect_sorted_rows(
        segments.listener_segments(core(spark, LISTENS, listens + CORE_EDGE_CASES))
    )
    assert (
        len({(row[0][:-2], row[-1]) for row in actual})
        == len({row[-1] for row in actual})
        == 4
    )


def test_steady_traffic_is_forecast_exactly(spark):
    listens = [
        {"state": state, "event_ts": timestamp_on_day(day, hour)}
        for day, hour, state in product(range(1, 29), [8, 20, 20], ["CA", "CA", ""])
    ]
    listens += [
        {"state": "NY", "event_ts": timestamp_on_day(22)},
        {"state": None},
        *CORE_EDGE_CASES,
    ]
    forecast_rows = collect_sorted_rows(
        forecast.forecast_hourly_streams(core(spark, LISTENS, listens), CUTOFF)
    )
    assert len(forecast_rows) == 2 * 168
    assert [row[3] for row in forecast_rows] == pytest.approx(
        [row[2] for row in forecast_rows]
    )


def test_artist_reach_deduplicates_listeners_across_days(spark):
    plays = [(0, "Ada"), (1, "Ada"), (1, "Ada"), (3, ""), (4, "Ada"), (4, None)]
    listens = [
        {"artist": "A", "event_ts": timestamp_on_day(day), "username": name}
        for day, name in plays
    ]
    sketches = estimates.artist_day_sketches(
        core(spark, LISTENS, listens + CORE_EDGE_CASES)
    )
    assert collect_sorted_rows(estimates.artist_reach(sketches).drop("artist")) == [
        ("month", dt.date(2024, 2, 1), 1, 1),
        ("month", march_date(1), 4, 2),
        ("week", dt.date(2024, 2, 26), 4, 2),
        ("week", march_date(4), 1, 1),
    ]


def test_listen_quantiles_ignore_negative_durations(spark):
    listens = core(
        spark,
        LISTENS,
        [{"listen_duration": s} for s in range(-5, 100)] + CORE_EDGE_CASES,
    )
    assert collect_sorted_rows(estimates.listen_quantiles(listens)) == [
        (march_date(1), None, 100, 9, 49, 89, 98)
    ]
