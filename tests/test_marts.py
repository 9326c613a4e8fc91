"""Tests for mart edge cases, published views and the materialized artist mart."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playlytics.marts import views
from playlytics.marts.artist_days import ArtistDayMart
from playlytics.marts.queries import listen_star_schema
from playlytics.operators.plays import qualified_plays
from playlytics.plans.load import Loader
from playlytics.sources.dataset import Dataset
from playlytics.sources.warehouse import Warehouse
from playlytics.topics import EVENT_DATE, LISTENS
from tests.support import (
    assert_results_equal,
    utc_timestamp,
    core,
    march_date,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    staged,
)


def test_play_qualifies_only_above_30_percent_of_song_duration(spark):
    durations = [
        (30, 100),
        (31, 100),
        (150, 100),
        (10, 0),
        (None, 100),
        (10, None),
        (3, 10),
    ]
    plays = [
        {"listen_duration": listen_secs, "song_duration": song_secs}
        for listen_secs, song_secs in durations
    ]
    listens = core(spark, LISTENS, plays)
    assert collect_sorted_rows(qualified_plays(listens), "listen_duration") == [
        (31,),
        (150,),
    ]
    assert collect_sorted_rows(
        qualified_plays(listens, ratio=1), "listen_duration"
    ) == [(150,)]
    assert collect_sorted_rows(views.top_songs(listens), "streams") == [(2,)]


def test_users_counts_distinct_usernames_regardless_of_listen_duration(spark):
    names = ["Ada", "Ada", "ada", None]
    listens = core(
        spark, LISTENS, [{"username": name, "listen_duration": 1} for name in names]
    )
    assert collect_sorted_rows(views.users(listens)) == [(march_date(1), None, None, 2)]


def test_top_songs_separates_same_title_by_different_artists(spark):
    listens = core(
        spark, LISTENS, [{"artist": artist, "song": "Home"} for artist in "AB"]
    )
    assert (
        collect_sorted_rows(views.top_songs(listens))
        == [(march_date(1), "Home", 1)] * 2
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_tied_top_artists_do_not_depend_on_partitioning(spark, partitions):
    listens = core(
        spark, LISTENS, [{"artist": artist} for artist in [None, *"LKJIHGFEDCBA"]]
    )
    top_artists_df = views.top_artists(listens.repartition(partitions))
    assert collect_sorted_rows(top_artists_df, "artist") == [
        (artist,) for artist in "ABCDEFGHIJ"
    ]


def test_states_are_not_normalized_and_null_surrogate_keys_are_not_counted(spark):
    listens = core(
        spark, LISTENS, [{"state": "ca"}, {"state": ""}, {"state": None, "sk": None}]
    )
    assert collect_sorted_rows(
        views.state_activeness(listens), "state_code", "streams"
    ) == [
        ("US-", 1),
        ("US-ca", 1),
        (None, 0),
    ]


def test_streams_by_hour_truncates_event_time_to_hour(spark):
    times = [
        utc_timestamp("09:59:59"),
        utc_timestamp("10:00"),
        utc_timestamp("1969-12-31 23:59:59.5"),
        None,
    ]
    listens = core(spark, LISTENS, [{"event_ts": time} for time in times])
    labels = collect_sorted_rows(views.streams_by_hour(listens), "t_time")
    assert labels == [("09:00:00",), ("10:00:00",), ("23:00:00",), (None,)]


def test_mart_does_not_unpersist_cached_input(spark):
    listens = core(spark, LISTENS, [{}]).cache()
    views.users(listens)
    assert listens.storageLevel.useMemory
    listens.unpersist()


def test_daily_stream_totals_match_across_marts(spark, usual):
    listens = Dataset(spark, usual).core(LISTENS)
    expected = collect_sorted_rows(
        qualified_plays(listens).groupBy(EVENT_DATE).agg(count("sk"))
    )
    for mart in (views.top_songs, views.state_activeness, views.streams_by_hour):
        assert (
            collect_sorted_rows(mart(listens).groupBy("t_date").agg(F.sum("streams")))
            == expected
        )


def test_views_include_newly_loaded_days_and_prune_partitions(spark):
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(LISTENS)
    table.create_or_replace(core(spark, LISTENS, [{}]))
    view_names = views.publish_views(spark, table.name, warehouse.database)
    assert views.publish_views(spark, table.name, warehouse.database) == view_names
    assert collect_sorted_rows(spark.table(view_names["v_top_songs"]), "t_date") == [
        (march_date(1),)
    ]

    event = {"ts": utc_timestamp("2024-03-02 08:00"), "duration": 100.0}
    Loader(lambda topic: staged(spark, topic, [event]), warehouse).load_day(
        LISTENS, march_date(2)
    )
    for name in view_names.values():
        assert collect_sorted_rows(spark.table(name), "t_date") == [
            (march_date(1),),
            (march_date(2),),
        ]
    single_day_df = spark.sql(
        f"SELECT * FROM {view_names['v_users']} WHERE t_date = DATE '2024-03-02'"
    )
    assert f"PartitionFilters: [isnotnull({EVENT_DATE}" in get_physical_plan(
        single_day_df
    )


def test_refresh_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    second_day_event = {
        "event_ts": utc_timestamp("2024-03-02 08:00"),
        "username": "Ada",
    }
    existing_df = core(spark, LISTENS, [{}, second_day_event])
    new_df = core(spark, LISTENS, [second_day_event])
    mart = ArtistDayMart(spark, str(tmp_path))
    mart.build(existing_df)
    first_day_files = sorted(tmp_path.glob("t_date=2024-03-01/*"))
    for _ in range(2):
        mart.refresh(existing_df.union(new_df), new_df)
        assert collect_sorted_rows(mart.read()) == [
            (march_date(1), None, 1, 0, False),
            (march_date(2), None, 2, 1, True),
        ]
    assert sorted(tmp_path.glob("t_date=2024-03-01/*")) == first_day_files


@pytest.mark.parametrize("dataset", ["usual", "hostile"])
def test_star_schema_has_one_fact_per_listen_with_matching_dimensions(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    facts = listen_star_schema(spark, data_dir)
    expected_sql = """
        SELECT ts, sessionId, itemInSession, s.artist, s.song, s.duration, a.userId, version,
               a.level, state, city, zip
        FROM stage_listens l
        LEFT JOIN song_catalog s ON s.artist = l.artist AND s.song = l.song
        LEFT JOIN user_level_history a
          ON a.userId = l.userId AND valid_from <= ts AND ts < coalesce(valid_to, 'infinity')
    """
    assert_results_equal(
        facts.drop("song_key", "account_key", "place_key"),
        run_sql(data_dir, expected_sql),
    )
    natural_keys = {
        "song": "artist song",
        "account": "userId version",
        "place": "state city zip",
    }
    for dimension, natural_key in natural_keys.items():
        members = set(
            collect_sorted_rows(facts, f"{dimension}_key", *natural_key.split())
        )
        assert (
            len(members)
            == len({row[0] for row in members})
            == len({row[1:] for row in members})
        )
