"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from playlytics.graph.passes import checkpoint_iteration
from playlytics.operators.skew import join_per_key
from playlytics.session import checkpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``: the smallest ``node`` in the same component.

    ``edges`` has the columns ``source`` and ``target`` and is treated as undirected.
    """
    oriented_edges = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("lower"),
    )
    oriented_edges = checkpoint(oriented_edges.distinct())
    iterations = count(1)
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint_iteration(
            _small_star(_large_star(oriented_edges)), next(iterations)
        )
    labelled_nodes = nodes.join(oriented_edges, "node", "left")
    return labelled_nodes.withColumn("component", coalesce("lower", "node")).drop(
        "lower"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = join_per_key(edges, min_neighbours, ["lower"], "left")
    return joined.select("node", coalesce("lowest", "lower").alias("lower")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    lower, lowest = col("lower"), col("lowest")
    upper_endpoint = when(lower == lowest, col("node")).otherwise(lower)
    joined = join_per_key(edges, _min_neighbours(edges), ["node"])
    return joined.select(upper_endpoint.alias("node"), lowest.alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("is_upper_end", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper_end").alias("down"), F.count("*").alias("all")
    )
    return degrees.filter((col("down") == 1) & (col("all") > 1)).isEmpty()
