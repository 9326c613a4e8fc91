"""Absorption probabilities for a goal state in a Markov chain."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, struct, when

from playlytics.graph.passes import checkpoint_iteration
from playlytics.operators.skew import join_per_key
from playlytics.session import checkpoint
from playlytics.sources.literals import literal_rows

_TOLERANCE = 1e-13
_NEGLIGIBLE_PROBABILITY = 1e-30
_HUB_DEGREE_RATIO = 4
_SPARSE_OUT_DEGREE = 8
_TRANSITION_BUDGET = 5_000_000


def reach_probabilities(transitions: DataFrame, goal: str) -> DataFrame:
    """Return each ``state`` with its ``visits`` and its ``probability`` of reaching ``goal``.

    Each iteration propagates the win and loss probabilities one transition backward. The fraction
    of unabsorbed mass that will eventually win is bounded by the minimum and maximum win ratios of
    the mass absorbed in that iteration. Iteration stops once the resulting error is within
    tolerance, either because little mass remains or because the chain has mixed.

    Between iterations, the transition matrix is squared to double its horizon, as long as this does
    not cause excessive fill-in. Long, sparse chains therefore converge in a logarithmic number of
    iterations, while chains that would become dense already mix quickly.

    Args:
        transitions: The observed transition ``count`` from each string ``state`` to each
            ``successor``, which is null where a walk ended. The counts come from finite walks, so
            every state has a path to termination.
        goal: The state to reach.
    """
    transitions = checkpoint(transitions)
    steps = transitions.filter(col("state") != goal).withColumnRenamed("count", "share")
    steps = checkpoint(_remove_self_loops(steps, goal))
    outcomes = literal_rows(
        transitions.sparkSession, [], "state string, won double, lost double"
    )
    unabsorbed = 1 - col("won") - col("lost")
    for iteration in count(1):
        outcomes = checkpoint_iteration(_advance(steps, outcomes, goal), iteration)
        max_unabsorbed, min_ratio, max_ratio = outcomes.agg(
            F.max(unabsorbed), F.min("ratio"), F.max("ratio")
        ).first()
        if min_ratio is None or max_unabsorbed * (max_ratio - min_ratio) <= _TOLERANCE:
            break
        steps = _square_transitions(steps, goal, iteration)
    correction = when(unabsorbed > _TOLERANCE, unabsorbed * (min_ratio or 0)).otherwise(
        0
    )
    probability = coalesce(
        col("won") + correction, (col("state") == goal).cast("double")
    )
    visits = transitions.groupBy("state").agg(F.sum("count").alias("visits"))
    joined = visits.join(outcomes, "state", "left")
    return joined.select(
        "state", "visits", least(probability, lit(1.0)).alias("probability")
    )


def _advance(steps: DataFrame, outcomes: DataFrame, goal: str) -> DataFrame:
    """Propagate ``won`` and ``lost`` back one step and add the win ``ratio`` of the increase."""
    successor = col("successor")
    share = col("share")
    previous = outcomes.select("state", "won", "lost")
    successor_outcomes = join_per_key(
        steps, previous.withColumnRenamed("state", "successor"), ["successor"], "left"
    )
    by_state = successor_outcomes.fillna(0.0).groupBy("state")
    updated = by_state.agg(
        F.sum(when(successor == goal, share).otherwise(share * col("won"))).alias(
            "won"
        ),
        F.sum(when(successor.isNull(), share).otherwise(share * col("lost"))).alias(
            "lost"
        ),
    )
    joined = updated.join(
        previous.toDF("state", "had_won", "had_lost"), "state", "left"
    ).fillna(0.0)
    prev_absorbed = col("had_won") + col("had_lost")
    absorbed_delta = col("won") + col("lost") - prev_absorbed
    won_delta = least(greatest(col("won") - col("had_won"), lit(0.0)), absorbed_delta)
    ratio = when(
        (absorbed_delta > 0) & (1 - prev_absorbed > _TOLERANCE),
        won_delta / absorbed_delta,
    )
    return joined.select("state", "won", "lost", ratio.alias("ratio"))


def _square_transitions(steps: DataFrame, goal: str, iteration: int) -> DataFrame:
    """Compose the transitions with themselves, unless this would cause excessive fill-in.

    A hub with an unusually high out-degree is deferred until its successors have been bypassed, so
    that it does not make the graph fully connected.
    """
    in_degrees = steps.groupBy(col("successor").alias("state")).count()
    degrees = in_degrees.join(steps.select("state", "width").distinct(), "state")
    num_composable, avg_degree = degrees.agg(F.sum("count"), avg("width")).first()
    if avg_degree is None or (
        avg_degree > _SPARSE_OUT_DEGREE
        and num_composable * avg_degree > _TRANSITION_BUDGET
    ):
        return steps
    composed = _compose_transitions(
        steps, steps.filter(col("width") <= _HUB_DEGREE_RATIO * avg_degree)
    )
    return checkpoint_iteration(_remove_self_loops(composed, goal), iteration)


def _remove_self_loops(steps: DataFrame, goal: str) -> DataFrame:
    """Drop self-loops, renormalise ``share`` and add each state's out-degree as ``width``.

    Dividing by the sum of the remaining shares is equivalent to dividing by one minus the self-loop
    probability, but stays numerically stable when that probability is close to 1.
    """
    state_window = Window.partitionBy("state")
    successor = col("successor")
    outgoing = steps.filter(~successor.eqNullSafe(col("state")))
    aggregated = outgoing.groupBy("state", "successor").agg(
        F.sum("share").alias("share")
    )
    pruned = aggregated.filter(
        (col("share") > _NEGLIGIBLE_PROBABILITY) | (successor == goal)
    )
    share = col("share") / F.sum("share").over(state_window)
    return pruned.withColumns(
        {"share": share, "width": F.count("*").over(state_window)}
    )


def _compose_transitions(steps: DataFrame, next_steps: DataFrame) -> DataFrame:
    """Extend each step by the ``next_steps`` from its successor, keeping unmatched steps as is."""
    next_hops = next_steps.select(
        struct("successor", "share").alias("then"), col("state").alias("successor")
    )
    has_next = col("then").isNotNull()
    return join_per_key(steps, next_hops, ["successor"], "left").select(
        "state",
        when(has_next, col("then.successor"))
        .otherwise(col("successor"))
        .alias("successor"),
        (col("share") * coalesce("then.share", lit(1.0))).alias("share"),
    )
