"""Event decoding, watermarking and deduplication for the live tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.operators.decode import decode
from playlytics.topics import Topic

ALLOWED_CLOCK_LEAD_SECONDS = 5 * utc.MINUTE
"""Clock skew tolerance: how far a device's clock may run ahead of the broker's."""


def timed_events(
    messages: DataFrame,
    topic: Topic,
    fields: Sequence[str],
    watermark_delay: str | None = None,
) -> DataFrame:
    """Return ``fields``, partition, offset and broker time for each message with an event time.

    Without a ``watermark_delay``, all late events are kept and Spark never evicts state. With one,
    a watermark is applied and future-dated events are also dropped, because a single skewed clock
    could advance the watermark by years and cause all other events to be discarded as late.
    """
    metadata_columns = ["partition", "msg_offset", "broker_ts"]
    events = decode(messages, topic, fields, keep=metadata_columns).filter(
        all_not_null("ts")
    )
    if watermark_delay is None:
        return events
    has_valid_ts = utc.seconds_between("broker_ts", "ts") <= ALLOWED_CLOCK_LEAD_SECONDS
    return events.filter(has_valid_ts).withWatermark("ts", watermark_delay)


def first_occurrences(
    events: DataFrame, key: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Deduplicate by ``key``, emitting each key with ``aggs`` in the batch where it first occurs.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    grouped = events.withColumn("batch_time", current_timestamp()).groupBy(*key)
    return grouped.agg(is_new, *aggs).filter("is_new").drop("is_new")
