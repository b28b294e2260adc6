"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
about log(n) iterations even on a long chain, and never adds edges. A node's neighbors are only
aggregated and joined, never collected, so high-degree nodes are handled safely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.joins import skew_join
from deckwright.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of an undirected graph to `root`, the smallest node in its component.

    `edges` must have two columns. Roots and isolated nodes get no row in the result.
    """
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current_edges = materialize(
        oriented.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _are_stars(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its smallest neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = skew_join(edges, min_neighbors, "root", "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_join(edges, min_neighbors, "node")
    return joined.select(source_node, "smallest").toDF("node", "root").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Check that every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    out_degree = F.count_if(F.col("end") == 0)
    node_status = endpoints.groupBy("id").agg(
        ((out_degree > 0) & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
