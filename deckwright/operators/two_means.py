"""K-means clustering (k=2) of the sets within each group, for all groups at once.

Sets are treated as binary vectors. Every group uses the same algorithm, without sampling: power
iteration approximates the principal axis, the sets are split at their mean projection, and Lloyd's
algorithm runs until almost no sets would be reassigned.

Groups that fit in one task are clustered in memory; larger groups use joins and aggregations. All
sums are over integers, so both implementations give identical results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deckwright.operators.baskets import explode_baskets
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.reshape import union_by_name
from deckwright.session import materialize

# Maximum total item count, across a group's sets, for clustering it in a single task.
ITEMS_PER_TASK = 1 << 20

# A group has converged when at most this fraction of its sets would be reassigned.
TOLERANCE = 0.01

_EPSILON = 1e-9
_POWER_ITERATIONS = 8

# Projections onto the axis are quantized to integers from 0 to this value.
_AXIS_LENGTH = 1024

_SET_KEYS = ["set_id", "group"]
_CLUSTER_IDS = (0, 1)


def two_means(
    baskets: DataFrame, min_sets: int, items_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Split each group with at least `min_sets` sets into two clusters.

    `baskets` is keyed by `group` and `set_id` and is read several times. The result has those
    keys, `cluster`, `cluster_size` and the squared `distance` to the cluster centroid.
    Cluster 0 contains the smallest `set_id`; cluster 1 is empty only if all sets are identical.
    """
    sets = baskets.select(*_SET_KEYS, "size").distinct()
    group_stats = sets.groupBy("group").agg(
        F.count("*").alias("crowd"), (F.sum("size") <= items_per_task).alias("fits")
    )
    group_stats = materialize_lookup(group_stats.filter(F.col("crowd") >= min_sets))
    initial_position = F.pmod(F.xxhash64("set_id"), F.lit(_AXIS_LENGTH))
    seeded = skew_join(baskets, group_stats, "group").withColumn(
        "position", initial_position
    )

    schema = StructType([baskets.schema[name] for name in _SET_KEYS])
    schema.add("cluster", "integer").add("distance", "double")
    results = [
        materialize(
            seeded.filter("fits")
            .groupBy("group")
            .applyInArrow(_cluster_in_memory, schema)
        )
    ]
    if not group_stats.filter("not fits").isEmpty():
        results += _cluster_distributed(materialize(seeded.filter("not fits")))
    return _normalize_cluster_labels(
        union_by_name([df.select(*schema.names) for df in results])
    )


def _squared_distance(set_size, dot, squared_norm, cluster_size):
    """Compute |x - m|^2 from |x|^2, dot(x, s) and |s|^2, for a cluster with mean m and sum s."""
    return set_size + (squared_norm / cluster_size - 2 * dot) / cluster_size


def _cluster_in_memory(baskets: pa.Table) -> pa.Table:
    items = baskets["items"].combine_chunks()
    _, first_rows, set_idx, _ = np.unique_all(baskets["set_id"].to_numpy())
    sets = baskets.select([*_SET_KEYS, "size", "position"]).take(first_rows)
    num_sets = len(first_rows)
    row_idx = set_idx[items.value_parent_indices().to_numpy()]
    col_idx = items.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
    sizes = sets["size"].to_numpy()
    positions = sets["position"].to_numpy()
    item_counts = np.bincount(col_idx)

    for _ in range(_POWER_ITERATIONS):
        axis = np.bincount(col_idx, positions[row_idx]) - np.floor(
            item_counts * (positions.sum() / num_sets)
        )
        products = np.bincount(row_idx, axis[col_idx], num_sets)
        positions = np.floor(
            (products - products.min()) / max(np.ptp(products), 1) * _AXIS_LENGTH
        )

    def compute_distances(mask: np.ndarray) -> np.ndarray:
        if not mask.any():
            return np.full(num_sets, np.inf)
        dots = np.bincount(
            row_idx, np.bincount(col_idx, mask[row_idx])[col_idx], num_sets
        )
        return np.maximum(
            _squared_distance(sizes, dots, dots[mask].sum(), mask.sum()), 0
        )

    labels = positions > positions.sum() / num_sets
    while True:
        distances = compute_distances(~labels), compute_distances(labels)
        current_dist = np.choose(labels, distances)
        other_dist = np.choose(~labels, distances)
        should_reassign = other_dist < current_dist - _EPSILON
        if not labels.any() and current_dist.max() > _EPSILON:
            labels[current_dist.argmax()] = True
        elif should_reassign.sum() > TOLERANCE * num_sets:
            labels ^= should_reassign
        else:
            result = {"cluster": labels.astype("int32"), "distance": current_dist}
            return pa.table({name: sets[name] for name in _SET_KEYS} | result)


def _cluster_distributed(baskets: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per Lloyd iteration, with the sets of any groups that converged."""
    for _ in range(_POWER_ITERATIONS):
        baskets = _run_power_iteration(baskets)
    label = (F.col("position") > F.col("centre")).cast("int").alias("cluster")
    labeled = skew_join(baskets, _compute_centers(baskets), "group").select(
        *_SET_KEYS, "size", label
    )
    remaining = materialize(labeled.distinct())
    converged = []
    while not remaining.isEmpty():
        active_groups = materialize_lookup(remaining.select("group").distinct())
        state = _run_lloyd_iteration(
            skew_join(baskets, active_groups, "group", "left_semi"), remaining
        )
        converged.append(state.filter("settled"))
        remaining = state.filter("not settled").select(*_SET_KEYS, "size", "cluster")
    return converged


def _compute_centers(baskets: DataFrame) -> DataFrame:
    sets = baskets.select(*_SET_KEYS, "position").distinct()
    return sets.groupBy("group").agg((F.sum("position") / F.count("*")).alias("centre"))


def _run_power_iteration(baskets: DataFrame) -> DataFrame:
    """Compute item weights from the set positions, then project the sets onto the new axis."""
    set_items = explode_baskets(baskets, "item")
    totals = set_items.groupBy("group", "item").agg(
        F.sum("position").alias("sum"), F.count("*").alias("holders")
    )
    weight = (F.col("sum") - F.floor(F.col("holders") * F.col("centre"))).alias(
        "weight"
    )
    axis = skew_join(totals, _compute_centers(baskets), "group").select(
        "group", "item", weight
    )
    products = (
        skew_join(set_items, materialize_lookup(axis), ["group", "item"])
        .groupBy(*_SET_KEYS)
        .agg(F.sum("weight").alias("product"))
    )
    extents = products.groupBy("group").agg(
        F.min("product").alias("lowest"),
        F.greatest(F.max("product") - F.min("product"), F.lit(1)).alias("extent"),
    )
    position = F.floor(
        (F.col("product") - F.col("lowest")) / F.col("extent") * _AXIS_LENGTH
    )
    projected = skew_join(products, extents, "group").select(
        *_SET_KEYS, position.alias("position")
    )
    return materialize(skew_join(baskets.drop("position"), projected, _SET_KEYS))


def _run_lloyd_iteration(baskets: DataFrame, labels: DataFrame) -> DataFrame:
    """Mark each group as converged, or reassign its sets to the nearest centroid."""
    cluster = F.col("cluster")
    distances = _add_centroid_distances(baskets.select(*_SET_KEYS, "items"), labels)

    # If cluster 1 is empty, seed it with the set farthest from the centroid of cluster 0.
    is_seed_candidate = (F.col("members_1") == 0) & (F.col("distance") > _EPSILON)
    seed_id = F.min(F.when(is_seed_candidate, F.struct(-F.col("distance"), "set_id")))[
        "set_id"
    ]
    within_tolerance = F.count_if("moving") <= TOLERANCE * F.count("*")
    group_status = distances.groupBy("group").agg(
        seed_id.alias("founder"), (seed_id.isNull() & within_tolerance).alias("settled")
    )
    should_reassign = ~F.col("settled") & (
        F.col("moving") | (F.col("set_id") == F.col("founder"))
    )
    next_cluster = (
        F.when(should_reassign, 1 - cluster).otherwise(cluster).alias("cluster")
    )
    with_status = skew_join(distances, group_status, "group")
    return materialize(
        with_status.select(*_SET_KEYS, "size", next_cluster, "distance", "settled")
    )


def _add_centroid_distances(baskets: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each set's `distance` to its centroid, and flag it `moving` if the other is closer."""
    cluster = F.col("cluster")
    item_counts = materialize_lookup(
        explode_baskets(skew_join(baskets, labels, _SET_KEYS), "item")
        .groupBy("group", "item")
        .agg(
            *(
                F.count_if(cluster == label).alias(f"holders_{label}")
                for label in _CLUSTER_IDS
            )
        )
    )
    dots = materialize(
        skew_join(explode_baskets(baskets, "item"), item_counts, ["group", "item"])
        .groupBy(*_SET_KEYS)
        .agg(
            *(F.sum(f"holders_{label}").alias(f"dot_{label}") for label in _CLUSTER_IDS)
        )
        .join(labels, _SET_KEYS)
    )
    agg_exprs = []
    for label in _CLUSTER_IDS:
        member_dot = F.when(
            cluster == label, F.col(f"dot_{label}").cast("decimal(19, 0)")
        )
        agg_exprs.append(F.count(member_dot).alias(f"members_{label}"))
        agg_exprs.append(F.sum(member_dot).cast("double").alias(f"norm_{label}"))
    distances = F.array(*map(_distance_to_centroid, _CLUSTER_IDS))
    return skew_join(dots, dots.groupBy("group").agg(*agg_exprs), "group").withColumns(
        {
            "distance": distances[cluster],
            "moving": distances[1 - cluster] < distances[cluster] - _EPSILON,
        }
    )


def _distance_to_centroid(side: int) -> Column:
    dot, squared_norm, cluster_size = (
        F.col(f"{name}_{side}") for name in ("dot", "norm", "members")
    )
    squared_dist = _squared_distance(F.col("size"), dot, squared_norm, cluster_size)
    return F.when(cluster_size > 0, F.greatest(squared_dist, F.lit(0.0))).otherwise(
        float("inf")
    )


def _normalize_cluster_labels(clustered: DataFrame) -> DataFrame:
    group_stats = clustered.groupBy("group").agg(
        F.min_by("cluster", "set_id").alias("first_cluster"),
        F.array(
            *(F.count_if(F.col("cluster") == label) for label in _CLUSTER_IDS)
        ).alias("sizes"),
    )
    return skew_join(clustered, group_stats, "group").select(
        "group",
        "set_id",
        (F.col("cluster") != F.col("first_cluster")).cast("int").alias("cluster"),
        F.col("sizes")[F.col("cluster")].alias("cluster_size"),
        "distance",
    )
