"""Top-n reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based rank in the ``position`` column.

    Spark applies a limit on ``row_number`` in every input partition before the shuffle, so a task
    receives at most ``n`` rows per group from each partition, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= n)
