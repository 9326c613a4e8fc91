"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from playlytics.graph.edges import resident_edges
from playlytics.operators.skew import join_per_key
from playlytics.session import checkpoint, checkpoint_with_metrics
from playlytics.sources.literals import literal_rows

# A virtual node that holds the total score of all dangling nodes. It reduces each iteration to one
# join and one aggregation, with no need to collect a total to the driver between iterations.
_DANGLING_NODE_ID = -1

_CHECKPOINT_INTERVAL = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after ``iterations``. Scores sum to 1.

    Node IDs are non-negative integers. Each node distributes its score along ``edges`` from
    ``source`` to ``target`` in proportion to ``weight``. Dangling nodes distribute theirs uniformly
    across all nodes. ``edges`` is read several times.
    """
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    nodes, metrics = checkpoint_with_metrics(
        nodes.join(out_weights, "node", "left"),
        nodes=count("*"),
        dead=count_if(isnull("total")),
    )
    num_nodes = max(metrics["nodes"], 1)
    virtual_node = literal_rows(nodes.sparkSession, [(_DANGLING_NODE_ID,)], "node int")
    uniform_score = (
        when(col("node") == _DANGLING_NODE_ID, metrics["dead"]).otherwise(1) / num_nodes
    )
    scores = nodes.select("node").union(virtual_node).withColumn("score", uniform_score)
    # A zero-weight self-loop retains the virtual node even if there are no dangling nodes.
    transitions = _transition_weights(nodes, num_nodes, edges).union(
        virtual_node.select("node", "node", lit(0.0))
    )
    incoming_score = F.sum(col("score") * col("share"))
    with resident_edges(transitions, "target", num_nodes) as transitions:
        for iteration in range(1, iterations + 1):
            scores = (
                join_per_key(
                    transitions,
                    scores.toDF("source", "score"),
                    ["source"],
                    key_count=num_nodes,
                )
                .groupBy(col("target").alias("node"))
                .agg(incoming_score.alias("score"))
                .withColumn(
                    "score", damping * col("score") + (1 - damping) * uniform_score
                )
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = checkpoint(scores)
    return scores.filter(col("node") != _DANGLING_NODE_ID)


def _transition_weights(
    nodes: DataFrame, num_nodes: int, edges: DataFrame
) -> DataFrame:
    """Return the ``share`` of each ``source``'s score that goes to each ``target``."""

    def with_out_weight(df: DataFrame, join_key: str) -> DataFrame:
        return join_per_key(
            df, nodes.toDF(join_key, "total"), [join_key], key_count=num_nodes
        )

    share = (col("weight") / col("total")).alias("share")
    edge_shares = with_out_weight(edges, "source").select("source", "target", share)
    dangling_shares = nodes.select(lit(_DANGLING_NODE_ID), "node", lit(1 / num_nodes))
    transitions = with_out_weight(edge_shares.union(dangling_shares), "target")
    targets = array_compact(array("target", when(isnull("total"), _DANGLING_NODE_ID)))
    return transitions.select("source", explode(targets).alias("target"), "share")
