"""Edge checkpointing and caching for iterative graph algorithms."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from playlytics.operators.skew import fits_broadcast, shuffle_tasks
from playlytics.session import checkpoint

_MIN_EDGES_PER_TASK = 50_000


@contextmanager
def resident_edges(
    edges: DataFrame, endpoint: str, node_count: int
) -> Iterator[DataFrame]:
    """Checkpoint ``edges`` for a block that aggregates node state by the column ``endpoint``.

    If the node set is small enough to broadcast, which also bounds the maximum degree, the edges
    are additionally partitioned by ``endpoint`` and cached, so iterations avoid a shuffle.
    """
    checkpointed = checkpoint(edges)
    if not fits_broadcast(node_count):
        yield checkpointed
        return
    num_partitions = math.ceil((checkpointed.count() + 1) / _MIN_EDGES_PER_TASK)
    cached = checkpointed.repartition(
        min(num_partitions, shuffle_tasks(edges.sparkSession)), endpoint
    ).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
