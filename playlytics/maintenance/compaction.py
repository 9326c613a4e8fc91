"""Compact the small files written by micro-batches into a few large files per daily partition."""

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, pmod

from playlytics.functions import utc
from playlytics.operators.conform import filter_period
from playlytics.sources.folders import TableFolder
from playlytics.sources.literals import literal_rows
from playlytics.sources.stage import Stage, StageSnapshot
from playlytics.topics import DAY_COLUMNS, Topic

DEFAULT_TARGET_BYTES = 128 * 2**20


def compact_stage(
    stage: Stage,
    topic: Topic,
    period: tuple[dt.date, dt.date] | None = None,
    target_bytes: int = DEFAULT_TARGET_BYTES,
) -> None:
    """Compact the days in the inclusive ``period`` (default: all) and switch readers to the result.

    Ingestion can run concurrently. Rows it appends to a compacted partition are read alongside the
    compacted rows and merged in by that partition's next compaction.
    """
    snapshot = stage.snapshot(topic)
    events = snapshot.events_with_origin()
    to_compact = filter_period(events, *period) if period else events
    snapshot.replace_days(
        lambda version: compact(to_compact, version.location.path, target_bytes)
    )


def restore_stage(stage: Stage, topic: Topic, history: DataFrame) -> None:
    """Bootstrap a topic by compacting ``history``, a scan of staged events. Reruns are no-ops."""
    if not stage.manifest(topic).read().get("latest"):
        if stage.folder(topic).location.exists():
            raise ValueError(
                f"{stage.data_path(topic)} is in use; restore before the first ingest"
            )
        StageSnapshot(stage, topic).replace_days(
            lambda version: compact(history, version.location.path)
        )


def compact(
    staged: DataFrame, path: str, target_bytes: int = DEFAULT_TARGET_BYTES
) -> TableFolder:
    """Copy the daily partitions of the Parquet scan ``staged`` to ``path`` at a target file size.

    A partition smaller than ``target_bytes`` becomes one file. Larger ones are distributed evenly
    over as many files as needed, with one task per file. Partitions absent from ``staged`` are
    preserved at ``path``, so the copy can be built incrementally.
    """
    spark = staged.sparkSession
    file_counts = _files_per_day(staged, target_bytes)
    file_offsets = accumulate(file_counts.values(), initial=0)
    layout_rows = zip(file_counts, file_counts.values(), file_offsets)
    # One row per calendar day, so this is always small enough to broadcast.
    layout = broadcast(
        literal_rows(spark, layout_rows, "_day string, _files int, _first_file int")
    )
    row_hash = F.hash("_metadata.file_path", "_metadata.row_index")
    repartitioned = (
        staged.withColumns({"_day": utc.staged_day_key(), "_origin": row_hash})
        .join(layout, "_day")
        .repartitionById(
            max(1, sum(file_counts.values())),
            col("_first_file") + pmod("_origin", "_files"),
        )
    )
    target_table = TableFolder(
        spark, path, staged.drop("_metadata").schema, DAY_COLUMNS
    )
    target_table.replace_partitions(repartitioned, rebalance=False)
    return target_table


def _files_per_day(staged: DataFrame, target_bytes: int) -> dict[str, int]:
    """Estimate the output file count per day, prorating multi-day input files by row count."""
    row_count = col("count")
    file_fraction = row_count / F.sum(row_count).over(Window.partitionBy("file_path"))
    file_counts = (
        staged.select(
            utc.staged_day_key().alias("_day"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        .groupBy("_day", "file_path", "file_size")
        .count()
        .withColumn("bytes", col("file_size") * file_fraction)
        .groupBy("_day")
        .agg(ceil(F.sum("bytes") / target_bytes))
    )
    return dict(file_counts.collect())
