"""Checkpointing for iterative algorithms."""

from pyspark.sql import DataFrame

from playlytics.session import checkpoint, scratch_folder
from playlytics.sources.folders import save_table

_MATERIALIZE_INTERVAL = 4


def checkpoint_iteration(df: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint the result of an iteration to the shared folder so it is computed only once.

    A checkpoint retains Spark's size estimate, which is squared on every iteration until planning
    takes longer than execution. Writing a table every few iterations resets it to the actual size.
    """
    return checkpoint(df) if iteration % _MATERIALIZE_INTERVAL else materialize(df)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back."""
    return save_table(df, scratch_folder(df.sparkSession, "pass")).read()
