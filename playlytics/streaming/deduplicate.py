"""Listen ingestion that deduplicates redelivered messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, lit, struct

from playlytics.functions import utc
from playlytics.sources.folders import TableFolder
from playlytics.streaming.events import first_occurrences, timed_events
from playlytics.streaming.runner import LiveJob, Pace, for_each_batch
from playlytics.topics import DAY_COLUMNS, LISTENS

LISTEN_IDENTITY = ["sessionId", "itemInSession", "ts", "userId", "artist", "song"]
"""The deduplication key for listens. Nulls compare as equal."""


def start_deduplicated_listens(
    messages: DataFrame, root: str, pace: Pace = Pace()
) -> LiveJob:
    """Stage each listen with an event time exactly once, across batches and restarts.

    Each batch writes its own subpartition within a day, which is overwritten on replay.
    """
    fields = LISTENS.event_schema.names
    non_key_fields = struct(*(name for name in fields if name not in LISTEN_IDENTITY))
    events = timed_events(messages, LISTENS, fields, pace.horizon)
    deduped = first_occurrences(
        events, LISTEN_IDENTITY, first(non_key_fields).alias("others")
    )
    listens = deduped.select(*LISTEN_IDENTITY, "others.*").withColumns(
        utc.calendar_parts("ts")
    )
    schema = LISTENS.stage_schema.add("batch", "long")
    folder = TableFolder(
        messages.sparkSession, f"{root}/data", schema, [*DAY_COLUMNS, "batch"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder.replace_partitions(batch.withColumn("batch", lit(batch_id)))

    query = for_each_batch(listens, write_batch, f"{root}/checkpoints", pace)
    return LiveJob(query, lambda: folder.read().select(*fields))
