"""Incrementally load staged days into the warehouse."""

import datetime as dt
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playlytics.functions import utc
from playlytics.operators.conform import (
    conform,
    filter_day,
    repartition_by_day,
    filter_period,
    to_core_layout,
    with_surrogate_key,
)
from playlytics.session import run_concurrently
from playlytics.sources.stage import StagedSource
from playlytics.sources.warehouse import Warehouse
from playlytics.topics import STAGED_DATE, TOPICS, Topic, topic_named

log = logging.getLogger(__name__)


def parse_day(text: str) -> dt.date:
    """Parse a ``dd.mm.yyyy`` date, raising ``ValueError`` for invalid input."""
    try:
        return dt.datetime.strptime(text, "%d.%m.%Y").date()
    except ValueError:
        raise ValueError(f"{text!r} is not a date of the form dd.mm.yyyy") from None


def should_load(
    day: dt.date, watermark: dt.date | None, unfinished: Collection[dt.date] = ()
) -> bool:
    """Check whether ``day`` is after the table's high-water mark, so reruns skip loaded days.

    Days in ``unfinished`` are always retried, as an interrupted load may have advanced the mark.
    """
    return watermark is None or watermark < day or day in unfinished


@dataclass(frozen=True)
class LoadResult:
    """Outcome of a load request for one topic and day."""

    topic: str
    load_date: dt.date
    mark_before: dt.date | None
    loaded: bool
    rows_added: int


@dataclass(frozen=True)
class Loader:
    """Load daily partitions from the ``staged`` source into ``warehouse``.

    All methods are idempotent, even after a crash, so each day appears in the table exactly once.
    Only one loader may write to a table at a time.

    ``staged_days``, such as :meth:`Stage.days`, must list at least every day in ``staged``.
    Without it, a catch-up needs an extra scan of the events to find their dates.
    """

    staged: StagedSource
    warehouse: Warehouse
    staged_days: Callable[[Topic], DataFrame] | None = None

    def load_day(
        self, topic: Topic | str, day: dt.date | str, reload: bool = False
    ) -> LoadResult:
        """Load one day, unless the table's high-water mark has already reached it.

        Args:
            topic: A topic or its name.
            day: A date or a ``dd.mm.yyyy`` string.
            reload: Ignore the high-water mark and overwrite the day with the current staged data.
                A day that has expired from the stage is left unchanged.
        """
        topic = topic_named(topic) if isinstance(topic, str) else topic
        day = parse_day(day) if isinstance(day, str) else day
        table = self.warehouse.table(topic)
        watermark = table.high_water_mark()
        needs_load = reload or should_load(
            day, watermark, table.journal.unfinished_days()
        )
        if needs_load:
            self._write(topic, filter_day(self.staged(topic), day), [day])
        rows_added = table.read_day(day).count() if needs_load else 0
        result = LoadResult(topic.name, day, watermark, needs_load, rows_added)
        log.info("%s", result)
        return result

    def load_previous_day(
        self, run_date: dt.date, topics: Sequence[Topic] = TOPICS
    ) -> list[LoadResult]:
        """Run the daily job, loading the day before ``run_date`` for all ``topics`` concurrently.

        A failing topic does not block the others. Its error is raised after they finish.
        """
        day = run_date - dt.timedelta(days=1)
        spark = self.warehouse.spark
        return run_concurrently(spark, lambda topic: self.load_day(topic, day), topics)

    def catch_up(
        self, topic: Topic, end_date: dt.date, start_date: dt.date | None = None
    ) -> list[dt.date]:
        """Backfill, in one pass, all days in the inclusive range that satisfy :func:`should_load`.

        Returns:
            The days that were loaded.
        """
        table = self.warehouse.table(topic)
        watermark = table.high_water_mark()
        unfinished = table.journal.unfinished_days()
        resume_date = (
            dt.date.min if watermark is None else min([watermark, *unfinished])
        )
        period = (max(resume_date, start_date or dt.date.min), end_date)
        day_col = utc.staged_date()
        staged = filter_period(self.staged(topic), *period)
        # List days after opening the events to avoid missing any added by a concurrent ingest.
        listing = (
            filter_period(self.staged_days(topic), *period)
            if self.staged_days
            else staged
        )
        days = [
            d
            for d in _rows_per_day(listing, day_col)
            if should_load(d, watermark, unfinished)
        ]
        if days:
            self._write(topic, staged.filter(day_col.isin(days)), days)
            days = sorted(table.loaded_days().intersection(days))
        log.info("%s: caught up on %d days", topic.name, len(days))
        return days

    def reload_late_days(
        self, topic: Topic, start_date: dt.date, end_date: dt.date
    ) -> list[dt.date]:
        """Overwrite each day in the inclusive range that has more staged rows than loaded rows.

        A late-arriving listen can truncate an earlier one, so the whole day is reprocessed. Other
        days keep their rows and surrogate keys, including days partially expired from the stage.

        Returns:
            The days that were overwritten.
        """
        staged = filter_period(self.staged(topic), start_date, end_date)
        day_col = utc.staged_date()
        loaded = self.warehouse.table(topic).read()
        partition_col = col(STAGED_DATE)
        staged_counts = _rows_per_day(staged, day_col)
        loaded_counts = _rows_per_day(
            loaded.filter(partition_col.between(start_date, end_date)), partition_col
        )
        days = [
            day
            for day, count in staged_counts.items()
            if count > loaded_counts.get(day, 0)
        ]
        if days:
            self._write(topic, staged.filter(day_col.isin(days)), days)
        log.info("%s: reloaded %d days", topic.name, len(days))
        return days

    def _write(self, topic: Topic, staged: DataFrame, days: Sequence[dt.date]) -> None:
        by_day = len(days) > 1
        if self.warehouse.all_fields:
            rows = with_surrogate_key(to_core_layout(staged, topic))
            rows = repartition_by_day(rows) if by_day else rows
        else:
            rows = conform(staged, topic, by_day)
        table = self.warehouse.table(topic)
        with table.journal.recording(days):
            table.write_days(rows, days)


def backlog(staged: DataFrame, high_water_mark: DataFrame) -> DataFrame:
    """Count rows per staged day and flag the days that pass the high-water mark check."""
    day = col("staged_date")
    watermark = col("high_water_mark")
    return (
        staged.groupBy(utc.staged_date().alias("staged_date"))
        .agg(F.count("*").alias("staged_rows"))
        .withColumn("high_water_mark", high_water_mark.scalar())
        .withColumn(
            "should_load", day.isNotNull() & (watermark.isNull() | (watermark < day))
        )
    )


def _rows_per_day(rows: DataFrame, day_col: Column) -> dict[dt.date, int]:
    """Return daily row counts sorted by date. Counting by partition only reads file footers."""
    return dict(sorted(rows.groupBy(day_col).count().collect()))
