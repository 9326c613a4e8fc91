"""Skew-tolerant window operations over the time-ordered events of a session or account.

A window sorts all rows of a key in one task. That is the cheapest plan for most keys, but does not
scale to hot keys such as bot sessions. :func:`apply_with_timelines` therefore uses plain windows
with a single shuffle for non-hot keys, and processes hot keys in one-minute slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    isnull,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.operators.skew import TASK, apply_by_key

SLICE_SECONDS = utc.MINUTE

Names = Sequence[str]

_DIRECTIONS = {"next": asc_nulls_last, "previous": desc_nulls_first}


@dataclass(frozen=True)
class Timelines:
    """Window operations for keys whose rows fit in a single task.

    ``order`` always lists a timestamp column and then tie-breakers, all ascending with nulls last.

    Attributes:
        keys: Partition columns that identify a timeline.
        has_copies: Whether rows with the same key can tie on all ``order`` columns.
    """

    keys: Names
    has_copies: bool = False

    def with_next(self, rows: DataFrame, order: Names, fields: Names = ()) -> DataFrame:
        """Add a ``next`` struct column, which is null for the last row of each key.

        It contains the next row's ``order`` columns, or the subset listed in ``fields``.
        """
        return self._with_neighbour(rows, "next", order, struct(*(fields or order)))

    def with_previous(
        self, rows: DataFrame, order: Names, fields: Names = ()
    ) -> DataFrame:
        """Add a ``previous`` struct column, like :meth:`with_next` but for the preceding row."""
        return self._with_neighbour(rows, "previous", order, struct(*(fields or order)))

    def with_running_sum(
        self, rows: DataFrame, name: str, value: Column, ts_col: str
    ) -> DataFrame:
        """Add column ``name`` with the running sum of ``value`` per key, including the current row.

        The keys and ``ts_col`` must be non-null and together uniquely identify each row.
        """
        return rows.withColumn(name, _running_sum(value, self.keys, ts_col))

    def _with_neighbour(
        self, rows: DataFrame, name: str, order: Names, value: Column
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*map(_DIRECTIONS[name], order))
        return rows.withColumn(name, lead(value).over(window))


class SlicedTimelines(Timelines):
    """Variant of :class:`Timelines` that scales to hot keys.

    Rows are sorted within short time slices, which are then combined using at most two rows per
    slice. A key's row count per task therefore grows with its time range, not its event volume.
    """

    def with_running_sum(
        self, rows: DataFrame, name: str, value: Column, ts_col: str
    ) -> DataFrame:
        slice_keys = ["_slice", *self.keys]
        sliced = rows.withColumn("_slice", utc.time_bucket(ts_col, SLICE_SECONDS))
        preceding_total = _running_sum(col("_total"), self.keys, "_slice") - col(
            "_total"
        )
        slice_offsets = (
            sliced.groupBy(*slice_keys)
            .agg(F.sum(value).alias("_total"))
            .select(*slice_keys, preceding_total.alias("_carried"))
        )
        return (
            sliced.join(slice_offsets, slice_keys)
            .withColumn(name, col("_carried") + _running_sum(value, slice_keys, ts_col))
            .drop("_slice", "_carried")
        )

    def _with_neighbour(
        self, rows: DataFrame, name: str, order: Names, value: Column
    ) -> DataFrame:
        # Each pass sorts a wider contiguous scope: duplicates within an input partition, then a
        # time slice, then the whole key. Interior rows (with neighbours on both sides) are resolved
        # and salted, so only each scope's two boundary rows share a window in the next pass.
        sort_keys = list(order)
        scopes = [[utc.time_bucket(order[0], SLICE_SECONDS)], []]
        if self.has_copies:
            rows = rows.withColumn("_lane", spark_partition_id())
            sort_keys.append("_lane")
            scopes.insert(0, sort_keys)
        is_interior = (col("_index") > 1) & all_not_null("_neighbour")
        updates = {
            name: coalesce(name, "_neighbour"),
            "_parked": coalesce("_parked", when(is_interior, xxhash64(*sort_keys))),
        }
        rows = rows.withColumns({"_parked": lit(None), name: lit(None)})
        for scope in scopes:
            window = Window.partitionBy(*scope, "_parked", *self.keys).orderBy(
                *map(_DIRECTIONS[name], sort_keys), isnull(name)
            )
            window_columns = {
                "_index": row_number().over(window),
                "_neighbour": lead(value).over(window),
            }
            rows = rows.withColumns(window_columns).withColumns(updates)
        return rows.drop("_lane", "_parked", "_index", "_neighbour")


def apply_with_timelines(
    rows: DataFrame,
    keys: Names,
    func: Callable[[DataFrame, Timelines], DataFrame],
    has_copies: bool = False,
    gather_by: str | None = None,
) -> DataFrame:
    """Apply ``func`` with :class:`SlicedTimelines` for hot keys and :class:`Timelines` otherwise.

    ``func`` must process each key independently. Hot key detection eagerly triggers a Spark job.
    See :func:`apply_by_key` for ``gather_by``.
    """
    partition_keys = keys if gather_by is None else [*keys, TASK]
    return apply_by_key(
        rows,
        keys,
        lambda non_hot_rows: func(non_hot_rows, Timelines(partition_keys, has_copies)),
        lambda hot_rows: func(hot_rows, SlicedTimelines(keys, has_copies)),
        gather_by,
    )


def distinct_steps(rows: DataFrame, keys: Names, order: Names) -> DataFrame:
    """Return distinct ``keys`` and ``order`` values, with each successor in the ``next`` struct."""
    # Duplicates are adjacent after sorting, so non-hot keys are deduplicated without aggregating.
    is_last_occurrence = ~col("next").eqNullSafe(struct(*order))
    return apply_by_key(
        rows.select(*keys, *order),
        keys,
        lambda df: Timelines(keys).with_next(df, order).filter(is_last_occurrence),
        lambda hot_rows: SlicedTimelines(keys).with_next(hot_rows.distinct(), order),
    )


def _running_sum(value: Column, keys: Names, order: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(order)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
