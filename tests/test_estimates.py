"""Test sketch error bounds on real data and on counts too large for sketches to be exact."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from playlytics.analytics import estimates, queries
from playlytics.topics import LISTENS
from tests.support import core, get_physical_plan, collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "hostile"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowd(spark):
    """300,000 listens: two artists with 150,000 listeners each, 50,000 of them in common."""
    number = col("number")
    return (
        core(spark, LISTENS, [{}])
        .withColumn("number", explode(sequence(lit(0), lit(299_999))))
        .repartition(8)
        .withColumn("artist", when(number < 150_000, "A").otherwise("B"))
        .withColumn("username", (number % 250_000).cast("string"))
        .withColumn(
            "song",
            when(number % 250 == 0, 'the "hit"').otherwise(number.cast("string")),
        )
    )


def assert_approx_counts_match(result, exact):
    actual = collect_sorted_rows(result)
    expected = collect_sorted_rows(exact)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    counts = [row[-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(counts, rel=0.03, abs=1)


def test_approx_daily_users_match_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT event_ts::DATE, user_gender, user_type, count(*), count(DISTINCT username)
        FROM core_listens GROUP BY ALL
    """
    estimated_df = queries.approx_daily_users(spark, data_dir)
    assert_approx_counts_match(estimated_df, run_sql(data_dir, exact_sql))


def test_daily_users_counts_empty_username_but_not_null(spark):
    listens_df = core(
        spark, LISTENS, [{"user_type": "free", "username": ""}, {"user_type": "paid"}]
    )
    assert collect_sorted_rows(estimates.daily_users(listens_df), "type", "amount") == [
        ("free", 1),
        ("paid", 0),
    ]


def test_approx_artist_reach_matches_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT period, date_trunc(period, event_ts)::DATE, artist, count(*),
               count(DISTINCT username)
        FROM (SELECT event_ts, artist, username, unnest(['week', 'month']) period FROM core_listens)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    """
    estimated_df = queries.approx_artist_reach(spark, data_dir)
    assert_approx_counts_match(estimated_df, run_sql(data_dir, exact_sql))


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    durations_sql = """
        SELECT event_ts::DATE, user_type, list(listen_duration)
        FROM core_listens WHERE listen_duration >= 0 GROUP BY ALL
    """
    actual = collect_sorted_rows(queries.approx_listen_quantiles(spark, data_dir))
    for row, (day, user_type, values) in zip(
        actual, collect_sorted_rows(run_sql(data_dir, durations_sql)), strict=True
    ):
        assert row[:3] == (day, user_type, len(values))
        for quantile, estimate in zip(
            estimates.QUANTILES.values(), row[3:], strict=True
        ):
            assert estimate in values
            assert (
                sum(v < estimate for v in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(v <= estimate for v in values)
                >= (quantile - 0.001) * len(values) - 1
            )


def test_heavy_hitter_songs_are_within_error_bounds(spark, data_dir):
    songs_sql = "SELECT artist, song, count(*) FROM counted_streams WHERE artist || song IS NOT NULL"
    exact = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(data_dir, f"{songs_sql} GROUP BY ALL"))
    }
    total = sum(exact.values())
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_heavy_songs(spark, data_dir))
    }
    assert {song for song, streams in exact.items() if streams >= 0.002 * total} <= set(
        actual
    )
    for song, (streams, total_streams) in actual.items():
        assert total_streams == total
        assert exact[song] >= 0.001 * total
        assert abs(streams - exact[song]) <= 0.00025 * total


def test_heavy_hitter_sketches_are_merged_in_two_stages(crowd):
    plan = get_physical_plan(estimates.heavy_hitter_songs(crowd))
    assert plan.index("partial_approx_top_k_combine") < plan.index(
        "hashpartitioning(branch"
    )


def test_approx_audience_overlap_is_within_error_bounds(spark, data_dir):
    top_artists_sql = """
        SELECT artist, list(username) FROM core_listens WHERE artist || username IS NOT NULL
        GROUP BY artist ORDER BY count(*) DESC, artist LIMIT 50
    """
    audience = {
        artist: set(usernames)
        for artist, usernames in collect_sorted_rows(run_sql(data_dir, top_artists_sql))
    }
    actual = collect_sorted_rows(queries.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (a, b) for a in audience for b in audience if a < b
    ]
    for a, b, *counts in actual:
        union_size = len(audience[a] | audience[b])
        overlap_size = len(audience[a] & audience[b])
        assert counts == pytest.approx(
            [union_size, overlap_size], abs=0.03 * union_size
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(crowd):
    assert collect_sorted_rows(estimates.daily_users(crowd), "amount") == [
        (pytest.approx(250_000, rel=0.03),)
    ]
    ((_, _, *counts),) = collect_sorted_rows(estimates.audience_overlap(crowd))
    assert counts == pytest.approx([250_000, 50_000], abs=0.03 * 250_000)
    assert collect_sorted_rows(estimates.heavy_hitter_songs(crowd)) == [
        (artist, 'the "hit"', pytest.approx(600, abs=75), 300_000) for artist in "AB"
    ]


def test_similar_listeners_have_no_false_positives_and_high_recall(spark, data_dir):
    exact = set(
        collect_sorted_rows(run_sql(data_dir, "SELECT * FROM similar_listener_pairs"))
    )
    actual = collect_sorted_rows(queries.approx_similar_listeners(spark, data_dir))
    assert set(actual) <= exact
    assert len(actual) == len(set(actual)) >= int(0.98 * len(exact))
