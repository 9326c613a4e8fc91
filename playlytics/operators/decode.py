"""Decode raw broker messages into typed events, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    json_object_keys,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from playlytics.functions import utc
from playlytics.topics import Topic

_CORRUPT_RECORD_COLUMN = "_parse_fault"
_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def is_json_object(value: Column) -> Column:
    """Check whether the binary column ``value`` contains a well-formed JSON object."""
    return json_object_keys(value.cast("string")).isNotNull()


def decode(
    messages: DataFrame,
    topic: Topic,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the JSON in each message's ``value`` into exactly one typed row.

    A missing or mistyped field becomes null without affecting the others. A value that is not a
    JSON object yields a row of nulls, so malformed messages cannot fail a stream. ``ts`` is
    converted from epoch milliseconds to a timestamp.

    Args:
        messages: DataFrame with a binary or string column ``value``.
        topic: Topic that defines the event schema.
        fields: Event fields to extract. Defaults to all fields.
        keep: Columns of ``messages`` to pass through.
    """
    fields = topic.event_schema.names if fields is None else fields
    value = col("value")
    # The generator blocks predicate pushdown, so each message is parsed only once regardless of
    # how many downstream filters reference its fields.
    parsed = messages.select(
        "*", explode(array(_parse(value, topic, fields))).alias("_event")
    )
    # Malformed JSON can yield partial results. Only the rare corrupt records need revalidating.
    is_valid = col(f"_event.{_CORRUPT_RECORD_COLUMN}").isNull() | is_json_object(value)
    events = parsed.withColumn("_event", when(is_valid, col("_event")))
    return events.select(*keep, *(_field(topic, name).alias(name) for name in fields))


def with_day_columns(events: DataFrame) -> DataFrame:
    """Add the stage's partition columns, derived from event time even for late-arriving events."""
    return events.withColumns(utc.calendar_parts("ts"))


def to_staged(messages: DataFrame, topic: Topic, keep: Sequence[str] = ()) -> DataFrame:
    """Convert messages to staged rows, with the passthrough columns in ``keep`` first."""
    return with_day_columns(decode(messages, topic, keep=keep))


def _parse(value: Column, topic: Topic, fields: Sequence[str]) -> Column:
    """Parse ``fields`` and their fallback keys into a struct.

    JSON keys are case-sensitive but column names are not, so the cast renames the fallback keys
    by position.
    """
    source_schema = StructType()
    target_schema = StructType()
    for name in fields:
        source_type = LongType() if name == "ts" else topic.event_schema[name].dataType
        source_schema.add(name, source_type)
        target_schema.add(name, source_type)
        if name in topic.fallback_keys:
            source_schema.add(topic.fallback_keys[name], source_type)
            target_schema.add(f"{name}_fallback", source_type)
    source_schema.add(_CORRUPT_RECORD_COLUMN, StringType())
    target_schema.add(_CORRUPT_RECORD_COLUMN, StringType())
    return from_json(value.cast("string"), source_schema, _JSON_OPTIONS).cast(
        target_schema
    )


def _field(topic: Topic, name: str) -> Column:
    value = col(f"_event.{name}")
    if name in topic.fallback_keys:
        value = coalesce(value, f"_event.{name}_fallback")
    return utc.from_millis(value) if name == "ts" else value
