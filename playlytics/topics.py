"""The three event topics and their staging and warehouse schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DAY_COLUMNS = ("year", "month", "day")
"""Partition columns of the staging tables: the UTC date parts of the event time."""

MESSAGE_COLUMNS = {
    "msg_offset": "bigint",
    "broker_ts": "timestamp",
    "value": "binary",
    "partition": "int",
}
"""Column names and types of a raw message. An offset is unique only within its partition."""

EVENT_DATE = "event_date"
"""Partition column of the warehouse tables: the UTC date of the event time."""

STAGED_DATE = "staged_date"
"""Subpartition column of the warehouse tables: the date of the row's source staging partition."""

# Column types shared by all schemas. Unlisted columns default to string.
_TYPES: dict[str, DataType] = {
    **dict.fromkeys(["ts", "event_ts", "registration_ts"], TimestampType()),
    **dict.fromkeys(["sessionId", "userId", "registration"], LongType()),
    **dict.fromkeys(["listen_duration", "song_duration"], LongType()),
    **dict.fromkeys(["itemInSession", "status", *DAY_COLUMNS], IntegerType()),
    **dict.fromkeys(["duration", "lon", "lat"], DoubleType()),
    "success": BooleanType(),
}


def _schema(names: str, **type_overrides: DataType) -> StructType:
    types = _TYPES | type_overrides
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


@dataclass(frozen=True, eq=False)
class Topic:
    """An event topic and its schemas.

    Attributes:
        name: Name of the Kafka topic, the staging directory and the warehouse table.
        short_name: Name used in the file names of a :class:`~playlytics.sources.dataset.Dataset`.
        event_schema: Schema of a decoded event. All fields are nullable.
        core_schema: Schema of the warehouse table, excluding its partition column.
        time_column: The warehouse column that holds the event time.
        fallback_keys: Maps a field to the alternative JSON key that some producers use for it.
    """

    name: str
    short_name: str = field(repr=False)
    event_schema: StructType = field(repr=False)
    core_schema: StructType = field(repr=False)
    time_column: str = field(default="event_ts", repr=False)
    fallback_keys: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def stage_schema(self) -> StructType:
        """The event schema followed by the staging partition columns."""
        return StructType([*self.event_schema, *_schema(" ".join(DAY_COLUMNS))])

    @property
    def declared_keys(self) -> list[str]:
        """All JSON keys read during decoding, including fallback keys."""
        return [*self.event_schema.names, *self.fallback_keys.values()]

    def with_fields(self, ddl: str) -> "Topic":
        """Return a copy with the fields in ``ddl`` added, skipping identical existing fields."""
        new_fields = [
            column
            for column in StructType.fromDDL(ddl)
            if column not in list(self.event_schema)
        ]
        used_names = {
            name.lower() for name in (*self.stage_schema.names, *MESSAGE_COLUMNS)
        }
        if conflicts := [
            column.name for column in new_fields if column.name.lower() in used_names
        ]:
            raise ValueError(
                f"{self.name} already has another column named {conflicts[0]}"
            )
        return replace(self, event_schema=StructType([*self.event_schema, *new_fields]))


# The producers' JSON fields and the warehouse table columns, in schema order.
LISTENS = Topic(
    name="listen_events",
    short_name="listens",
    event_schema=_schema(
        "artist song duration ts sessionId auth level itemInSession city zip state userAgent "
        "lon lat userId lastName firstName gender registration"
    ),
    core_schema=_schema(
        "sk event_ts artist song listen_duration song_duration state city username user_gender "
        "user_type"
    ),
    fallback_keys={"sessionId": "sessionid"},
)

PAGE_VIEWS = Topic(
    name="page_view_events",
    short_name="page_views",
    event_schema=_schema(
        "ts sessionId page auth method status level itemInSession city zip state userAgent "
        "lon lat userId lastName firstName gender registration artist song duration"
    ),
    core_schema=_schema(
        "sk event_ts page duration artist state city user_gender user_type username",
        duration=LongType(),
    ),
)

AUTH = Topic(
    name="auth_events",
    short_name="auth",
    event_schema=_schema(
        "ts sessionId level itemInSession city zip state userAgent lon lat userId lastName "
        "firstName gender registration success"
    ),
    core_schema=_schema("sk artist state city registration_ts"),
    time_column="registration_ts",
)

TOPICS = (LISTENS, PAGE_VIEWS, AUTH)


def topic_named(name: str) -> Topic:
    """Look up a topic by name; raise ``ValueError`` if it is unknown."""
    for topic in TOPICS:
        if topic.name == name:
            return topic
    valid_names = ", ".join(topic.name for topic in TOPICS)
    raise ValueError(f"unknown topic {name!r}; expected one of {valid_names}")
