"""Merge-on-read live tables, where each batch appends only its own rows."""

from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlytics.sources.folders import TableFolder
from playlytics.streaming.runner import LiveJob, Pace, for_each_batch

SEGMENT_SPANS = (4096, 256, 16, 1)
"""Segment ``n`` covers the last ``span`` batches, using the first span that divides ``n``."""

_SEGMENT = "segment"
_COMPLETE = "_complete"


class DeltaTable:
    """A merge-on-read table with one immutable segment per batch, at ``root/data/segment=N``.

    Batch segments are numbered from 1; segment 0 holds the seed data. Compaction is tiered: every
    16th segment includes the previous 15, and likewise at higher tiers, so reads open a few dozen
    directories and no row is written more than four times. Superseded segments are never read
    again and may be expired, but their ``_complete`` markers must be kept.

    Args:
        spark: The Spark session used for reads and writes.
        root: A dedicated directory for the table and its streaming checkpoint.
        schema: The schema of the stored rows.
        merge: Reduces rows while preserving the schema. Must be commutative and associative.
        partition_by: The partition columns within a segment.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_by: Sequence[str] = (),
    ):
        self._root, self._merge = root, merge
        self._data = TableFolder(spark, f"{root}/data", schema, partition_by)

    def read(self) -> DataFrame:
        """Return the current rows, merged across segments."""
        batch_count = bisect_left(
            range(1, 2**31), True, key=lambda n: not self._is_complete(n)
        )
        return self._merge(self.read_before(batch_count))

    def read_before(self, batch_id: int, partitions: str = "") -> DataFrame:
        """Return unmerged rows from before ``batch_id``, optionally pruned by a partition glob."""
        segment_ids = [0] * self._is_complete(0) + _covering_segments(0, batch_id)
        return self._read(segment_ids, partitions)

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``. This is a no-op if it is already seeded."""
        self._write(0, rows)

    def follow(self, stream: DataFrame, pace: Pace) -> LiveJob:
        """Start a streaming query that appends each batch of ``stream``."""
        query = for_each_batch(stream, self.apply, f"{self._root}/checkpoints", pace)
        return LiveJob(query, self.read)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append one batch. Replaying the latest batch is idempotent."""
        segment_id = batch_id + 1
        existing = self._read(
            _covering_segments(segment_id - _segment_span(segment_id), batch_id)
        )
        self._write(segment_id, existing.unionByName(batch))

    def _read(self, segment_ids: Sequence[int], partitions: str = "") -> DataFrame:
        folders = [f"{_SEGMENT}={segment_id}" for segment_id in segment_ids]
        if folders and partitions:
            folders = self._data.location.find(f"{{{','.join(folders)}}}/{partitions}")
        return self._data.read_paths(folders)

    def _write(self, segment_id: int, rows: DataFrame) -> None:
        data = self._data
        segment = self._data.location / f"{_SEGMENT}={segment_id}"
        if not self._is_complete(segment_id):
            folder = TableFolder(
                data.spark, segment.path, data.schema, data.partition_by
            )
            folder.overwrite(self._merge(rows))
            (segment / _COMPLETE).touch()
        elif segment_id:
            # Spark commits streaming state only if the replayed batch is evaluated.
            rows.write.format("noop").mode("append").save()

    def _is_complete(self, segment_id: int) -> bool:
        return (self._data.location / f"{_SEGMENT}={segment_id}/{_COMPLETE}").exists()


def _segment_span(segment_id: int) -> int:
    return next(span for span in SEGMENT_SPANS if segment_id % span == 0)


def _covering_segments(after: int, through: int) -> list[int]:
    """Return the IDs of the fewest segments that cover the range ``(after, through]``."""
    segment_ids = []
    while through > after:
        segment_ids.append(through)
        through -= _segment_span(through)
    return segment_ids
