"""Transform staged events into the warehouse schema."""

import datetime as dt
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, when

from playlytics.functions import utc
from playlytics.functions.events import full_name, surrogate_key, whole_seconds
from playlytics.functions.nulls import all_not_null
from playlytics.operators.timelines import apply_with_timelines
from playlytics.topics import (
    AUTH,
    DAY_COLUMNS,
    EVENT_DATE,
    LISTENS,
    PAGE_VIEWS,
    STAGED_DATE,
    Topic,
)

SESSION_DAY = ("sessionId", "userId", STAGED_DATE)
"""Window partition keys. A listen can only be truncated by another with the same keys.

The staged date is included so that daily and multi-day loads produce the same result.
"""

LISTEN_ORDER = ("ts", "itemInSession", "artist", "song", "duration")


def filter_day(staged: DataFrame, day: dt.date) -> DataFrame:
    """Filter to one staged day, with partition pruning if the stage is partitioned."""
    return staged.filter(
        (col("year") == day.year)
        & (col("month") == day.month)
        & (col("day") == day.day)
    )


def filter_period(
    staged: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Filter to the staged days from ``start_date`` to ``end_date``, inclusive.

    The bounds are expressed on the stored columns to allow Parquet predicate pushdown.
    """
    year, month, day = map(col, DAY_COLUMNS)

    def compare_date(bound: dt.date, op: Callable[[Column, int], Column]) -> Column:
        month_day_condition = op(month, bound.month) | (
            (month == bound.month) & op(day, bound.day)
        )
        return op(year, bound.year) | ((year == bound.year) & month_day_condition)

    is_out_of_range = compare_date(start_date, operator.lt) | compare_date(
        end_date, operator.gt
    )
    return staged.filter(~is_out_of_range & utc.staged_date().isNotNull())


def to_core_layout(staged: DataFrame, topic: Topic) -> DataFrame:
    """Apply the warehouse's timestamp and partition columns, keeping all event fields."""
    return _with_dates(staged).withColumnRenamed("ts", topic.time_column)


def with_surrogate_key(rows: DataFrame) -> DataFrame:
    """Add a surrogate key ``sk`` that is unique even across duplicate rows."""
    return rows.withColumn("sk", surrogate_key())


def repartition_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by date, keeping each small day in one partition and splitting large days."""
    return rows.hint("rebalance", EVENT_DATE, STAGED_DATE)


def with_durations(
    listens: DataFrame,
    keys: Sequence[str] = SESSION_DAY,
    order: Sequence[str] = LISTEN_ORDER,
    gather_by: str | None = None,
) -> DataFrame:
    """Add ``song_duration`` and ``listen_duration``, in whole seconds.

    Events record the song length, not the playback time. A song is assumed to play to its end or
    until the next listen with the same ``keys``, whichever comes first. A listen with a null user,
    session or timestamp has no next listen. See :func:`apply_with_timelines` for ``gather_by``.
    """
    in_session = all_not_null("userId", "sessionId")
    # Salt listens that have no session with their timestamp to avoid skew on null keys.
    salted = listens.withColumn("_apart", when(~in_session, col("ts")))
    ordered = apply_with_timelines(
        salted,
        [*keys, "_apart"],
        lambda rows, timelines: timelines.with_next(rows, order, ["ts"]),
        has_copies=True,
        gather_by=gather_by,
    )
    song_secs = whole_seconds(col("duration"))
    secs_to_next = floor(utc.seconds_between("ts", "next.ts"))
    listen_secs = when(in_session & (secs_to_next < song_secs), secs_to_next).otherwise(
        song_secs
    )
    durations = {"song_duration": song_secs, "listen_duration": listen_secs}
    return ordered.withColumns(durations).drop("_apart", "next")


def core_listens(
    staged: DataFrame, username: Column | None = None, by_day: bool = False
) -> DataFrame:
    """Conform staged listens. An existing ``listen_duration`` column is used as is.

    ``username`` defaults to the full name, so users with the same name count as one listener. See
    :func:`conform` for ``by_day``.
    """
    listens = _with_listener(_with_dates(staged), username)
    if "listen_duration" in staged.columns:
        listens = listens.withColumn("song_duration", whole_seconds(col("duration")))
        listens = repartition_by_day(listens) if by_day else listens
    else:
        # Break all ties so that reloads are deterministic.
        order = [*LISTEN_ORDER, "state", "city", "username", "user_gender", "user_type"]
        listens = with_durations(
            listens, order=order, gather_by=STAGED_DATE if by_day else None
        )
    return _select_declared_columns(listens, LISTENS)


def core_page_views(staged: DataFrame, username: Column | None = None) -> DataFrame:
    """Conform staged page views. See :func:`core_listens` for ``username``."""
    views = _with_listener(_with_dates(staged), username)
    views = views.withColumn("duration", whole_seconds(col("duration")))
    return _select_declared_columns(views, PAGE_VIEWS)


def core_auth(staged: DataFrame) -> DataFrame:
    """Conform staged login attempts.

    Despite its name, ``registration_ts`` is the time of the attempt. ``artist`` is always null.
    """
    return _select_declared_columns(
        _with_dates(staged).withColumn("artist", lit(None)), AUTH
    )


def conform(staged: DataFrame, topic: Topic, by_day: bool = False) -> DataFrame:
    """Conform events to ``topic``'s table schema, adding new surrogate keys and partition columns.

    ``by_day`` colocates each day in a few partitions for writing. For listens, this reuses the
    shuffle that partitions by session.
    """
    if topic is LISTENS:
        return core_listens(staged, by_day=by_day)
    conformed = {PAGE_VIEWS: core_page_views, AUTH: core_auth}[topic](staged)
    return repartition_by_day(conformed) if by_day else conformed


def _with_dates(staged: DataFrame) -> DataFrame:
    date_columns = {EVENT_DATE: utc.date("ts"), STAGED_DATE: utc.staged_date()}
    return staged.withColumns(date_columns).drop(*DAY_COLUMNS)


def _with_listener(events: DataFrame, username: Column | None) -> DataFrame:
    with_username = events.withColumn(
        "username", full_name() if username is None else username
    )
    return with_username.withColumnsRenamed(
        {"gender": "user_gender", "level": "user_type"}
    )


def _select_declared_columns(events: DataFrame, topic: Topic) -> DataFrame:
    keyed_events = with_surrogate_key(events.withColumnRenamed("ts", topic.time_column))
    schema_columns = (
        col(field.name).cast(field.dataType) for field in topic.core_schema
    )
    return keyed_events.select(*schema_columns, EVENT_DATE, STAGED_DATE)
