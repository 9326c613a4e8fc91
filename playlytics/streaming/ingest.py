"""Streaming ingestion from broker topics into the staging layer.

Ingestion is stateless and has no watermark: late events are appended to their event day's
partition, and messages without a valid timestamp go to the null partition.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from playlytics.operators.decode import to_staged
from playlytics.sources.broker import MessageSource
from playlytics.sources.stage import Stage
from playlytics.streaming.runner import LiveJob, Pace, append_parquet, await_all
from playlytics.topics import DAY_COLUMNS, MESSAGE_COLUMNS, TOPICS, Topic


def start_ingest(
    source: MessageSource, stage: Stage, topic: Topic, pace: Pace = Pace()
) -> LiveJob:
    """Start ingesting one topic, resuming from its checkpoint if one exists."""
    raw_columns = list(MESSAGE_COLUMNS) if stage.archive else []
    events = to_staged(source(topic), stage.declared(topic), raw_columns)
    folder = stage.folder(topic)
    options = {"retention": stage.retention} if stage.retention else {}
    # Rebalance so a day with a few late rows gets one file, not one per task; large days are split.
    rebalanced = events.hint("rebalance", *DAY_COLUMNS)
    query = append_parquet(
        rebalanced, folder, stage.checkpoint_path(topic), pace, **options
    )
    return LiveJob(query, lambda: stage.read(topic))


def ingest(
    source: MessageSource,
    stage: Stage,
    topics: Sequence[Topic] = TOPICS,
    pace: Pace = Pace(),
) -> None:
    """Ingest ``topics`` as independent streaming queries and await their termination.

    If any query fails, at startup or later, the others are stopped and its error is raised.
    """
    with ExitStack() as stack:
        queries = []
        for topic in topics:
            query = start_ingest(source, stage, topic, pace).query
            stack.callback(query.stop)
            queries.append(query)
        await_all(queries)
