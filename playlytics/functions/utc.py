"""UTC date and time functions.

Spark's built-in date functions use the session time zone. These use epoch arithmetic instead,
so an event maps to the same day and hour in every Spark session.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    ifnull,
    lit,
    month,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    try_make_timestamp_ntz,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000

MAX_EPOCH_MILLIS = 253_402_300_799_999
"""The last millisecond of the year 9999, in epoch milliseconds."""


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; return null outside the years 1970 to 9999."""
    return timestamp_millis(when(millis.between(0, MAX_EPOCH_MILLIS), millis))


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the number of whole intervals of ``seconds`` between the epoch and ``ts``."""
    return floor(unix_seconds(ts) / seconds)


def time_bucket_start(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``seconds``."""
    return timestamp_seconds(time_bucket(ts, seconds) * seconds)


def date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing ``ts``."""
    return trunc(date(ts), "week")


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour."""
    return time_bucket_start(ts, HOUR)


def hour_of_day(ts: Column | str) -> Column:
    """Return the hour of ``ts``, from 0 to 23."""
    return pmod(time_bucket(ts, HOUR), lit(24)).cast("int")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` of ``ts``."""
    day = date(ts)
    return {"year": year(day), "month": month(day), "day": dayofmonth(day)}


def staged_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns; return null if invalid."""
    zero = lit(0)
    return try_make_timestamp_ntz("year", "month", "day", zero, zero, zero).cast("date")


def staged_day_key() -> Column:
    """Build a null-safe string key from the ``year``, ``month`` and ``day`` columns."""
    parts = (
        ifnull(col(part).cast("string"), lit("")) for part in ("year", "month", "day")
    )
    return concat_ws("/", *parts)


def midnight(day: dt.date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return lit(dt.datetime.combine(day, dt.time(), dt.UTC))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
