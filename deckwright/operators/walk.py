"""A random walk with restart on a weighted bipartite graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.joins import skew_join
from deckwright.session import materialize

_ROUND_TRIPS_PER_CHECKPOINT = 3


def random_walk_with_restart(
    edges: DataFrame, start_node: str, steps: int, restart_prob: float
) -> DataFrame:
    """Return each `right` node's probability `mass` after `steps` steps from `start_node`.

    `edges` has distinct rows of `left`, `right` and a positive `weight`; `start_node` is a left
    node. At each step, every node sends the fraction `restart_prob` of its mass to `start_node`
    and distributes the rest along its edges in proportion to weight.

    The mass on one side depends only on the other side's mass at the previous step, so each step
    traverses the edges in only one direction. One shuffle of the edges serves several steps.
    """
    transitions = _compute_transition_probabilities(edges, 1 - restart_prob)
    left_to_right = transitions.select(
        "left", "right", F.col("from_left").alias("share")
    )
    right_to_left = transitions.select(
        "left", "right", F.col("from_right").alias("share")
    )
    is_start = F.col("left") == start_node

    # After an even number of steps, the initial mass is back on the left, so any mass on the
    # right comes only from restarts.
    initial_mass = 1.0 if steps % 2 else restart_prob
    mass = left_to_right.filter(is_start).select(
        "right", (F.col("share") * initial_mass).alias("mass")
    )
    for round_trip in range(1, (steps + 1) // 2):
        left_mass = _propagate_mass(mass, right_to_left, "right", "left")
        with_restart = left_mass.withColumn(
            "mass", F.col("mass") + is_start.cast("int") * restart_prob
        )
        mass = _propagate_mass(with_restart, left_to_right, "left", "right")
        if round_trip % _ROUND_TRIPS_PER_CHECKPOINT == 0:
            mass = materialize(mass)
    return mass.filter((F.col("mass") > 0) & F.lit(steps > 0))


def _compute_transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Add each edge's transition probability in both directions, scaled by `damping`."""
    transitions = edges
    for side in ("left", "right"):
        totals = edges.groupBy(side).agg(F.sum("weight").alias("total"))
        prob = damping * F.col("weight") / F.col("total")
        transitions = (
            skew_join(transitions, totals, side)
            .withColumn(f"from_{side}", prob)
            .drop("total")
        )
    return materialize(transitions)


def _propagate_mass(
    mass: DataFrame, transitions: DataFrame, source: str, target: str
) -> DataFrame:
    contributions = skew_join(transitions, mass, source)
    return contributions.groupBy(target).agg(
        F.sum(F.col("mass") * F.col("share")).alias("mass")
    )
