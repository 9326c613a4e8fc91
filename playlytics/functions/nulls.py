"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(*cols: str) -> Column:
    """Return whether all of the given columns are non-null.

    Unlike ``dropna``, this predicate is pushed down to the Parquet scan and lets the optimizer
    remove redundant null checks, so two branches of a plan can reuse the same shuffle.
    """
    return reduce(and_, map(isnotnull, cols))
