"""Columns derived from the fields of a single event."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    floor,
    lit,
    try_divide,
    uuid,
    when,
)

from playlytics.functions.nulls import all_not_null

STREAM_RATIO_THRESHOLD = 0.3
"""A listen counts as a stream when its completion ratio is strictly above this threshold."""

STATE_CODE_PREFIX = "US-"

_BIGINT_RANGE = float(2**63)


def completion_ratio() -> Column:
    """Return ``listen_duration / song_duration``, or null if the song duration is zero or null."""
    return try_divide("listen_duration", "song_duration")


def is_qualified(threshold: float = STREAM_RATIO_THRESHOLD) -> Column:
    """Return whether the completion ratio is strictly above ``threshold``."""
    return completion_ratio() > threshold


def is_stream() -> Column:
    """Return whether a warehouse listen counts as a stream: qualified, with a surrogate key."""
    return all_not_null("sk") & is_qualified()


def state_code() -> Column:
    """Format ``state`` as an ISO 3166-2 code, such as ``US-CA``, preserving nulls."""
    return concat(lit(STATE_CODE_PREFIX), "state")


def full_name() -> Column:
    """Concatenate ``firstName`` and ``lastName`` with a space; return null if both are null."""
    has_name = coalesce("firstName", "lastName").isNotNull()
    return when(has_name, concat_ws(" ", "firstName", "lastName"))


def whole_seconds(duration: Column) -> Column:
    """Return the floor of ``duration``, or null if it is NaN or outside the bigint range."""
    return when(
        (duration >= -_BIGINT_RANGE) & (duration < _BIGINT_RANGE), floor(duration)
    )


def surrogate_key() -> Column:
    """Generate a random UUID for each row."""
    return uuid()
