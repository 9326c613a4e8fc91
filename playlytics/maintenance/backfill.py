"""Backfill newly declared fields for events that were staged without them."""

from playlytics.functions import utc
from playlytics.operators.decode import to_staged
from playlytics.sources.stage import Stage
from playlytics.topics import Topic


def backfill_fields(stage: Stage, topic: Topic) -> list[str]:
    """Reprocess the archived messages of ``topic`` using the currently declared schema.

    Readers switch to the new partitions atomically, and ingestion can run concurrently. Archived
    messages may have expired, so a day is skipped unless its archived and staged row counts match.

    Returns:
        The skipped days, as ``year/month/day``.
    """
    snapshot = stage.snapshot(topic)
    day_key = utc.staged_day_key()
    decoded = snapshot.of_open_accounts(
        to_staged(snapshot.messages(), stage.declared(topic))
    )
    staged_counts = dict(
        snapshot.events_with_origin().groupBy(day_key).count().collect()
    )
    archive_counts = dict(decoded.groupBy(day_key).count().collect())
    skipped = sorted(
        day for day, count in staged_counts.items() if archive_counts.get(day) != count
    )
    snapshot.replace_days(
        lambda version: version.overwrite(decoded.filter(~day_key.isin(skipped)))
    )
    return skipped
