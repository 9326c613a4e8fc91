"""Aggregates that select a value from a group's first or last row.

Unlike window functions, these use partial aggregation before the shuffle, so a heavily skewed
group costs no more to shuffle than a small one.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, max_by, min_by, struct


def first_by(value: Column | str, order_by: Sequence[str]) -> Column:
    """Return ``value`` from the group's first row by ``order_by`` (ascending, nulls last)."""
    return min_by(value, _nulls_last(order_by))


def last_by(value: Column | str, order_by: Sequence[str]) -> Column:
    """Return ``value`` from the group's last row by ``order_by`` (ascending, nulls last)."""
    return max_by(value, _nulls_last(order_by))


def _nulls_last(order_by: Sequence[str]) -> Column:
    return struct(*(field for name in order_by for field in (isnull(name), col(name))))
