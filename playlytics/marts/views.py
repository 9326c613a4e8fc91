"""Definitions of the five mart views.

Each is defined once, in SQL, because catalog views require SQL text. The functions below run the
same SQL on any DataFrame with the listen table's columns. The marts group by the table's partition
column, so filters on ``t_date`` benefit from partition pruning.
"""

from pyspark.sql import DataFrame, SparkSession

from playlytics.functions.events import STATE_CODE_PREFIX, STREAM_RATIO_THRESHOLD

MART_DATABASE = "music_dm"

TOP_ARTIST_DAYS = 10

_QUALIFIED = f"try_divide(listen_duration, song_duration) > {STREAM_RATIO_THRESHOLD}D"

VIEWS = {
    "v_users": """
        SELECT event_date AS t_date, user_gender AS gender, user_type AS type,
               count(DISTINCT username) AS amount
        FROM {listens}
        GROUP BY event_date, user_gender, user_type
    """,
    "v_top_songs": f"""
        SELECT event_date AS t_date, song, count(sk) AS streams
        FROM {{listens}}
        WHERE {_QUALIFIED}
        GROUP BY event_date, artist, song
    """,
    "v_top_artists": f"""
        SELECT event_date AS t_date, artist, count(sk) AS streams
        FROM {{listens}}
        WHERE {_QUALIFIED}
        GROUP BY event_date, artist
        ORDER BY streams DESC, t_date NULLS LAST, artist NULLS LAST
        LIMIT {{n}}
    """,
    "v_state_activeness": f"""
        SELECT event_date AS t_date, '{STATE_CODE_PREFIX}' || state AS state_code,
               count(sk) AS streams
        FROM {{listens}}
        WHERE {_QUALIFIED}
        GROUP BY event_date, state
    """,
    "v_streams_permutation": f"""
        SELECT event_date AS t_date, lpad(string(utc_hour), 2, '0') || ':00:00' AS t_time,
               count(sk) AS streams
        FROM (SELECT *, pmod(unix_seconds(event_ts), 86400) DIV 3600 AS utc_hour FROM {{listens}})
        WHERE {_QUALIFIED}
        GROUP BY event_date, utc_hour
    """,
}


def publish_views(
    spark: SparkSession, listen_table: str, database: str | None = MART_DATABASE
) -> dict[str, str]:
    """Create or replace the marts as views over the table or view named ``listen_table``.

    The views are not materialized, so they reflect later loads. They are persisted in the catalog
    under ``database``, or created as session-scoped temporary views if it is ``None``.

    Returns:
        A mapping from each mart's name to its SQL identifier.
    """
    if database is None:
        view_type = "TEMPORARY VIEW"
        names = {view: view for view in VIEWS}
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        view_type = "VIEW"
        names = {view: f"{database}.{view}" for view in VIEWS}
    for view, query in VIEWS.items():
        definition = query.format(listens=listen_table, n=TOP_ARTIST_DAYS)
        spark.sql(f"CREATE OR REPLACE {view_type} {names[view]} AS {definition}")
    return names


def users(listens: DataFrame) -> DataFrame:
    """Count distinct listeners per day, gender and account type, regardless of listen duration."""
    return _query_view("v_users", listens)


def top_songs(listens: DataFrame) -> DataFrame:
    """Count streams per day and song. Identical titles by different artists get separate rows."""
    return _query_view("v_top_songs", listens)


def top_artists(listens: DataFrame, n: int = TOP_ARTIST_DAYS) -> DataFrame:
    """Return the top ``n`` (day, artist) pairs by streams, breaking ties by date, then artist."""
    return _query_view("v_top_artists", listens, n=n)


def state_activeness(listens: DataFrame) -> DataFrame:
    """Count streams per day and state, using the state codes that map charts expect."""
    return _query_view("v_state_activeness", listens)


def streams_by_hour(listens: DataFrame) -> DataFrame:
    """Count streams per day and UTC hour, with the hour formatted like ``09:00:00``."""
    return _query_view("v_streams_permutation", listens)


def _query_view(view: str, listens: DataFrame, **params: int) -> DataFrame:
    # Spark uncaches DataFrames passed to sql(), so pass a derived one to keep the caller's cache.
    return listens.sparkSession.sql(
        VIEWS[view], listens=listens.filter("true"), **params
    )
