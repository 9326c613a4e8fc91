"""A journal that distinguishes completed loads from interrupted ones.

A Parquet commit moves daily partitions into place one at a time. After a crash, a table's latest
partition may be incomplete, or earlier partitions may be missing.
"""

import datetime as dt
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import groupby

from playlytics.sources.files import Location


class LoadJournal:
    """An append-only folder of empty marker files named ``SEQUENCE_STARTDATE_NUMDAYS_STATUS``."""

    def __init__(self, folder: Location):
        self._folder = folder

    @contextmanager
    def recording(self, days: Collection[dt.date]) -> Iterator[None]:
        """Mark ``days`` as unfinished until the ``with`` block completes successfully."""
        self._note("begun", days)
        yield
        self._note("finished", days)

    def unfinished_days(self) -> set[dt.date]:
        """Return the days whose latest load started but did not finish."""
        status_by_day = {}
        for name in self._folder.names():
            _, start, num_days, status = name.split("_")
            for offset in range(int(num_days)):
                status_by_day[
                    dt.date.fromisoformat(start) + dt.timedelta(days=offset)
                ] = status
        return {day for day, status in status_by_day.items() if status == "begun"}

    def _note(self, status: str, days: Collection[dt.date]) -> None:
        """Write one marker file for each range of consecutive days."""
        sequence_number = len(self._folder.names())
        for _, run in groupby(
            enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0]
        ):
            dates = [day for _, day in run]
            (
                self._folder / f"{sequence_number:09d}_{dates[0]}_{len(dates)}_{status}"
            ).touch()
