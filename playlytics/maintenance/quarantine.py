"""Quarantine invalid messages that no daily load would process."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, sha2, struct, when

from playlytics.operators.combine import union_topics
from playlytics.quality.messages import with_rejection_reason
from playlytics.sources.folders import TableFolder
from playlytics.topics import Topic


def validate(
    read_messages: Callable[[Topic], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Split the messages of all topics into disjoint valid and rejected DataFrames."""
    validated = union_topics(
        lambda topic: with_rejection_reason(read_messages(topic), topic)
    )
    is_valid = isnull("reason")
    return validated.filter(is_valid).drop("reason"), validated.filter(~is_valid)


def quarantine(read_messages: Callable[[Topic], DataFrame], path: str) -> TableFolder:
    """Append rejected messages to the table at ``path``, with their payload and rejection reason.

    Messages already in the table are not appended again, and are retained after they expire from
    the broker. They are keyed by topic, partition and offset, falling back to the broker timestamp
    and a payload hash when the offset is null.
    """
    _, rejected = validate(read_messages)
    table = TableFolder(rejected.sparkSession, path, rejected.schema, ["topic"])
    fallback_key = when(
        isnull("msg_offset"), struct("broker_ts", sha2("value", 256).alias("digest"))
    )
    dedup_key = struct(
        "topic", "partition", "msg_offset", fallback_key.alias("content")
    )
    existing = table.read().select(dedup_key.alias("identity"))
    table.append(
        rejected.withColumn("identity", dedup_key).join(
            existing, "identity", "left_anti"
        )
    )
    return table
