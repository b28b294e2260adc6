"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts all sets by its own sequence of MinHash values. Sets that agree on the first few
values form a region (an LSH bucket). Within a region, a set's prefix is extended until at most
`leaf_size` sets share it, and these neighbours by longest common prefix become its candidates.
Depth therefore adapts to density, and the candidate count grows linearly with the number of sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckwright.llm.ragged import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from deckwright.llm.words import mix64, odd_multipliers
from deckwright.operators.joins import skew_join

LABELS_SCHEMA = "array<struct<region: long, path: long>>"

# Number of MinHash values in a label's path below its region, stored as one byte each.
_PATH_LEVELS = 7

# Regions are salted into groups of about this many sets, so a hot region is sorted by many tasks.
_SETS_PER_SHARE = 512


@dataclass(frozen=True)
class Forest:
    trees: int
    region_depth: int = 5
    leaf_size: int = 8

    @classmethod
    def reaching(cls, similarity: float, miss_rate: float = 1e-7, **kwargs) -> "Forest":
        """Size a forest so two sets at `similarity` share no region with probability <= `miss_rate`."""
        tree_miss_rate = max(1 - similarity ** cls(1, **kwargs).region_depth, miss_rate)
        return cls(math.ceil(math.log(miss_rate, tree_miss_rate)), **kwargs)

    def labels(self, sets: Ragged) -> pa.Array:
        """Compute the region and path of each set of hashes in every tree. Empty sets get none."""
        hashes = (sets.values >> np.uint64(32)).astype(np.uint32)
        set_starts = sets.firsts
        multipliers = odd_multipliers(self.trees * self.region_depth).astype(np.uint32)
        minhashes = np.stack(
            [np.minimum.reduceat(hashes * m, set_starts) for m in multipliers], axis=1
        )
        minhashes = mix64(
            minhashes.astype(np.uint64) + odd_multipliers(len(multipliers))
        )

        # Paths reuse the MinHash values of subsequent trees, so the regions remain independent.
        tree_offsets = np.arange(self.trees) * self.region_depth
        regions = np.add.reduceat(minhashes, tree_offsets, axis=1)
        paths = np.zeros_like(regions)
        for level in range(self.region_depth, self.region_depth + _PATH_LEVELS):
            paths = (
                paths * 256
                + minhashes.take(tree_offsets + level, axis=1, mode="wrap") % 256
            )
        offsets = lengths_to_offsets((sets.lengths > 0) * self.trees)
        return to_list_array(
            offsets, to_struct_array(region=regions.ravel(), path=paths.ravel())
        )

    def neighbours(self, entries: DataFrame) -> DataFrame:
        """Return `node`, `partner` and `family` for each pair of sets sharing a leaf, per tree."""
        salt = F.pmod(
            F.xxhash64("node", "region"), F.ceil(F.col("members") / _SETS_PER_SHARE)
        )
        region_window = Window.partitionBy("region", "share")
        path_window = region_window.orderBy("path", "node")
        path = F.col("path")
        # A prefix overflows a leaf if more than `leaf_size` consecutive rows around this one share it.
        lead_prefix_len = _common_prefix_length(
            path, F.lead(path, self.leaf_size).over(path_window)
        )
        overflow_depth = F.max("spanning").over(
            path_window.rowsBetween(-self.leaf_size, 0)
        )
        following = F.collect_list(F.struct("path", "node"))
        leaf_neighbours = F.filter(
            "following",
            lambda other: _common_prefix_length(path, other["path"]) >= F.col("depth"),
        )
        return (
            entries.withColumn("share", salt)
            .withColumn("spanning", lead_prefix_len)
            .select(
                "node",
                "path",
                F.least(F.zeroifnull(overflow_depth + 1), F.lit(_PATH_LEVELS)).alias(
                    "depth"
                ),
                following.over(path_window.rowsBetween(1, self.leaf_size - 1)).alias(
                    "following"
                ),
                F.min(F.xxhash64("node")).over(region_window).alias("family"),
            )
            .select(
                "node", F.explode(leaf_neighbours["node"]).alias("partner"), "family"
            )
        )

    def crowded(self, entries: DataFrame) -> DataFrame:
        """Return the entries of dense (multi-leaf) regions, where not all pairs are generated."""
        return entries.filter(F.col("members") > min(self.leaf_size, _SETS_PER_SHARE))


def find_colliding_entries(labelled_nodes: DataFrame) -> DataFrame:
    """Return `node`, `region`, `path` and region size (`members`) for regions with multiple sets."""
    entries = labelled_nodes.select("node", F.inline("labels"))
    region_sizes = entries.groupBy("region").agg(F.count("*").alias("members"))
    return skew_join(entries, region_sizes.filter("members > 1"), "region")


def build_hub_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set with its region's hub: the member whose regions have the largest total size.

    Among many edited copies, the hub is the original, which they resemble more than each other.
    """
    centrality = entries.groupBy("node").agg(F.sum("members").alias("company"))
    hub_node = F.max(F.struct("company", "node"))["node"].alias("partner")
    hubs = entries.join(centrality, "node").groupBy("region").agg(hub_node)
    pairs = skew_join(entries, hubs, "region").filter(F.col("node") != F.col("partner"))
    return pairs.select("node", "partner", F.xxhash64("partner").alias("family"))


def _common_prefix_length(path: Column, other_path: Column) -> Column:
    """Return the length of the longest common prefix of two paths, or null if either is null."""
    diff_bits = path.bitwiseXOR(other_path)
    return sum((diff_bits < 256**level).cast("int") for level in range(_PATH_LEVELS))
