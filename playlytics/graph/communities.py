"""Community detection using the Louvain method with parallel local moves.

See Blondel et al., "Fast unfolding of communities in large networks" (2008).
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pmod, struct, when, xxhash64

from playlytics.graph.components import connected_components
from playlytics.graph.edges import resident_edges
from playlytics.graph.passes import materialize, checkpoint_iteration
from playlytics.operators.numbering import with_dense_id
from playlytics.operators.skew import join_per_key
from playlytics.session import checkpoint, checkpoint_with_metrics

# If all nodes moved at once, neighbours would oscillate between communities indefinitely.
_MOVE_FRACTION = 0.8


def modularity_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Partition a weighted graph into internally connected communities.

    Nodes move between communities while modularity improves. The communities then become the nodes
    of a coarser graph, and this repeats until a level yields no gain. There is no iteration limit.

    Args:
        edges: ``source``, ``target`` and a positive ``weight``, with each edge in both directions.
        tolerance: Convergence threshold for the modularity gain. Must be positive.

    Returns:
        Each ``node``, its ``strength`` (weighted degree) and its ``community``, which is
        identified by its smallest node.
    """
    edges, metrics = checkpoint_with_metrics(edges, weight=F.sum("weight"))
    total_weight = metrics["weight"] or 1
    strengths = edges.groupBy(col("source").alias("name")).agg(
        F.sum("weight").alias("strength")
    )
    nodes, node_count = with_dense_id(strengths, "node")
    for endpoint in ("source", "target"):
        edges = edges.join(nodes.select(col("name").alias(endpoint), "node"), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("node", endpoint)
    normalized_edges = checkpoint(
        edges.withColumn("weight", col("weight") / total_weight)
    )
    mass = (col("strength") / total_weight).alias("mass")
    weighted_nodes = nodes.select("node", mass, xxhash64("name").alias("dice"))
    labels = _cluster_recursively(
        weighted_nodes, node_count, normalized_edges, tolerance
    )
    # Moving a node can disconnect its previous community, so split into connected components.
    components = checkpoint(
        connected_components(
            nodes, _intra_community_edges(labels, node_count, normalized_edges)
        )
    )
    community_names = components.groupBy("component").agg(
        F.min("name").alias("community")
    )
    labelled_nodes = join_per_key(components, community_names, ["component"])
    return labelled_nodes.select(col("name").alias("node"), "strength", "community")


def _cluster_recursively(
    nodes: DataFrame, node_count: int, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Return each ``node`` with its ``community`` after this level and all coarser levels."""
    # Zero-weight self-loops make staying a candidate. Existing self-loops do not affect the gain.
    non_loop_edges = edges.filter(col("source") != col("target")).select(
        "source", "target", "weight"
    )
    candidate_edges = non_loop_edges.union(nodes.select("node", "node", lit(0.0)))
    singletons = nodes.withColumn("community", col("node"))
    with resident_edges(candidate_edges, "source", node_count) as candidate_edges:
        assignments, gain = _optimize_local_moves(
            singletons, node_count, candidate_edges, tolerance
        )
    labels = assignments.select("node", "community")
    if gain <= tolerance:
        return labels
    coarse_nodes = assignments.groupBy(col("community").alias("node"))
    coarse_nodes = materialize(
        coarse_nodes.agg(F.sum("mass").alias("mass"), bit_xor("dice").alias("dice"))
    )
    for endpoint in ("source", "target"):
        non_loop_edges = join_per_key(
            non_loop_edges,
            labels.toDF(endpoint, "community"),
            [endpoint],
            key_count=node_count,
        )
        non_loop_edges = non_loop_edges.drop(endpoint).withColumnRenamed(
            "community", endpoint
        )
    coarse_edges = materialize(
        non_loop_edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    coarse_labels = _cluster_recursively(
        coarse_nodes, coarse_nodes.count(), coarse_edges, tolerance
    ).toDF("group", "community")
    node_groups = labels.toDF("node", "group")
    return join_per_key(
        node_groups, coarse_labels, ["group"], key_count=node_count
    ).drop("group")


def _optimize_local_moves(
    assignments: DataFrame, node_count: int, edges: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best assignments and their modularity gain.

    Simultaneous moves can cancel out, so a gain within ``tolerance`` halves the move fraction. This
    converges: each iteration either raises the bounded modularity or halves the expected gain.
    """
    best_assignments = None
    modularity_history = []
    best_potential_gain = 0.0
    move_fraction = _MOVE_FRACTION
    for iteration in itertools.count(1):
        scored_nodes = checkpoint_iteration(
            _score_moves(assignments, node_count, edges), iteration
        )
        modularity, potential_gain = (
            x or 0 for x in scored_nodes.agg(F.sum("worth"), F.sum("gain")).first()
        )
        if modularity_history and modularity <= modularity_history[-1] + tolerance:
            move_fraction /= 2
        if not modularity_history or modularity > modularity_history[-1]:
            best_assignments = scored_nodes
            best_potential_gain = potential_gain
            modularity_history.append(modularity)
        if best_potential_gain * move_fraction <= tolerance:
            return best_assignments, modularity_history[-1] - modularity_history[0]
        should_move = (
            pmod(xxhash64("dice", lit(iteration)), lit(2**30)) < move_fraction * 2**30
        )
        next_community = when(should_move, col("best")).otherwise(col("community"))
        assignments = best_assignments.withColumn("community", next_community)


def _score_moves(
    assignments: DataFrame, node_count: int, edges: DataFrame
) -> DataFrame:
    """Compute each node's modularity contribution (``worth``), ``best`` move and its ``gain``."""
    labels = assignments.select(
        col("node").alias("target"), col("community").alias("option")
    )
    volumes = assignments.groupBy(col("community").alias("option")).agg(
        F.sum("mass").alias("volume")
    )
    mass = col("mass")
    is_current_community = col("option") == col("community")
    volume_without_node = col("volume") - when(is_current_community, mass).otherwise(0)
    score = col("attraction") - mass * volume_without_node
    candidates = (
        join_per_key(edges, labels, ["target"], key_count=node_count)
        .groupBy(col("source").alias("node"), "option")
        .agg(F.sum("weight").alias("attraction"))
    )
    # Spark splits a skewed join partition only if the next step requires a shuffle anyway.
    candidates = join_per_key(candidates, assignments, ["node"], key_count=node_count)
    return (
        join_per_key(candidates, volumes, ["option"], key_count=node_count)
        .groupBy("node", "mass", "community", "dice")
        .agg(
            F.max(struct(score, is_current_community, "option"))["option"].alias(
                "best"
            ),
            F.max(when(is_current_community, score)).alias("worth"),
            (2 * (F.max(score) - F.max(when(is_current_community, score)))).alias(
                "gain"
            ),
        )
    )


def _intra_community_edges(
    labels: DataFrame, node_count: int, edges: DataFrame
) -> DataFrame:
    labelled_edges = join_per_key(
        edges, labels.toDF("source", "community"), ["source"], key_count=node_count
    )
    join_keys = ["target", "community"]
    return join_per_key(
        labelled_edges, labels.toDF(*join_keys), join_keys, key_count=node_count
    )
