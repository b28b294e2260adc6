"""Near-duplicate set detection using MinHash LSH, verified by exact Jaccard similarity."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.baskets import (
    MAX_ITEMS,
    content_hash,
    is_complete_basket,
    build_baskets,
    explode_baskets,
)
from deckwright.operators.joins import materialize_lookup, salted_join, skew_join
from deckwright.session import materialize

# Probability of missing a pair exactly at the threshold; it drops quickly at higher similarity.
FALSE_NEGATIVE_RATE = 0.005

# MinHash values per band. Two sets that share a third of their items collide in 2 of 100,000 bands.
BAND_LENGTH = 10


def find_near_duplicates(
    memberships: DataFrame,
    groups: DataFrame,
    threshold: float,
    min_size: int,
    max_items: int = MAX_ITEMS,
) -> DataFrame:
    """Find pairs of sets in the same group with a Jaccard similarity of at least `threshold`.

    `memberships` has `set_id` and a non-null `item`, and may contain duplicates; `groups` maps each
    `set_id` to its `group`. The result has `set_id`, `other_id`, `group`, `shared` and `similarity`,
    with `set_id < other_id`. Identical sets are searched once, through a single representative,
    and are never missed.
    """
    hashed = memberships.withColumn("item", F.xxhash64("item"))
    baskets = build_baskets(hashed, "item", max_items, facts=groups)
    eligible = baskets.where(F.col("size") >= min_size).withColumn(
        "content", content_hash("set_id")
    )
    sets = materialize(eligible)
    overlaps = _compute_exact_overlaps(_find_lsh_candidates(sets, threshold), sets)
    overlap = F.col("shared")
    similar_pairs = materialize(
        overlaps.withColumn(
            "similarity", overlap / (F.col("size") + F.col("other_size") - overlap)
        )
        .where(F.col("similarity") >= threshold)
        .select("group", "content", "other_content", "shared", "similarity")
    )
    return _expand_exact_duplicates(
        similar_pairs, materialize(sets.drop("items").distinct())
    )


def _find_lsh_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pair representatives that share an LSH bucket; `FALSE_NEGATIVE_RATE` sets the band count."""
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE)
        / math.log1p(-(min(threshold, 0.99) ** BAND_LENGTH))
    )
    ids = sets.where(is_complete_basket()).select("group", "content", "set_id")
    representatives = ids.groupBy("group", "content").agg(
        F.min("set_id").alias("set_id")
    )
    duplicates = materialize_lookup(
        ids.select("set_id").join(representatives, "set_id", "left_anti")
    )
    signatures = _compute_minhash_signatures(
        skew_join(sets, duplicates, "set_id", "left_anti"), num_bands * BAND_LENGTH
    )
    buckets = F.transform(
        F.lit(list(range(1, num_bands * BAND_LENGTH, BAND_LENGTH))),
        lambda start: F.xxhash64(
            "group", start, F.slice("signature", start, BAND_LENGTH)
        ),
    )
    banded = materialize(signatures.select("set_id", buckets.alias("buckets")))
    banded = banded.select("set_id", F.explode("buckets").alias("bucket"))
    shared_buckets = banded.groupBy("bucket").count().where(F.col("count") > 1)
    collisions = materialize(skew_join(banded, shared_buckets, "bucket", "left_semi"))
    return materialize(
        salted_join(
            collisions,
            collisions.withColumnRenamed("set_id", "other_set_id"),
            ["bucket"],
        )
        .where(F.col("set_id") < F.col("other_set_id"))
        .select("set_id", "other_set_id")
        .distinct()
    )


def _compute_minhash_signatures(sets: DataFrame, num_hashes: int) -> DataFrame:
    """Compute MinHash signatures, taking the element-wise minimum across an oversized set's rows."""
    multipliers = (
        np.random.default_rng(0).integers(1 << 31, size=num_hashes, dtype=np.int32) | 1
    )

    @F.pandas_udf("array<int>")
    def minhash_udf(batch: pd.Series) -> pd.Series:
        hashes = np.concatenate(batch.tolist()).astype(np.int32)
        sizes = batch.map(len).to_numpy()
        starts = np.cumsum(sizes) - sizes
        minima = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ]
        return pd.Series(list(np.column_stack(minima)))

    signature = minhash_udf("items").alias("signature")
    merged_signature = F.sort_array(F.collect_list(F.struct("place", "least")))["least"]
    oversized_signatures = (
        sets.where(~is_complete_basket())
        .select(
            "set_id", "group", F.posexplode(minhash_udf("items")).alias("place", "hash")
        )
        .groupBy("set_id", "group", "place")
        .agg(F.min("hash").alias("least"))
        .groupBy("set_id", "group")
        .agg(merged_signature)
    )
    return (
        sets.where(is_complete_basket())
        .select("set_id", "group", signature)
        .union(oversized_signatures)
    )


def _compute_exact_overlaps(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute each pair's exact overlap by array intersection, or by a join for oversized sets."""
    pair_cols = ["group", "content", "size", "other_content", "other_size"]
    candidate_ids = candidates.select(
        F.explode(F.array("set_id", "other_set_id")).alias("set_id")
    )
    sets = skew_join(
        sets, materialize_lookup(candidate_ids.distinct()), "set_id", "left_semi"
    )
    arrays = sets.withColumn("items", F.when(is_complete_basket(), F.col("items")))
    arrays = arrays.where(F.isnotnull("items")).union(
        arrays.where(F.isnull("items")).distinct()
    )
    left = skew_join(candidates, arrays, "set_id")
    pairs = materialize(
        skew_join(left, _add_other_prefix(arrays), ["other_set_id", "group"])
        .withColumn(
            "shared",
            F.array_size(F.array_intersect("items", "other_items")).cast("long"),
        )
        .drop("items", "other_items")
    )
    regular_pairs = pairs.dropna(subset="shared")
    oversized_pairs = pairs.where(F.isnull("shared"))
    if oversized_pairs.isEmpty():
        return regular_pairs.select(*pair_cols, "shared")
    set_items = explode_baskets(sets, "item").select("set_id", "item")
    left_items = salted_join(oversized_pairs, set_items, ["set_id"])
    right_items = set_items.toDF("other_set_id", "item")
    shared_items = skew_join(left_items, right_items, right_items.columns, "left_semi")
    return regular_pairs.select(*pair_cols, "shared").union(
        shared_items.groupBy(*pair_cols).count()
    )


def _expand_exact_duplicates(similar_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand content hash pairs into set ID pairs, and add the pairs of exact duplicates."""
    duplicates = (
        sets.groupBy("group", "content", "size").count().where(F.col("count") > 1)
    )
    exact_pairs = duplicates.select("group", "content", "content", "size", F.lit(1.0))
    members = sets.select("group", "content", "set_id")
    left = skew_join(members, similar_pairs.union(exact_pairs), ["group", "content"])
    ids = (F.col("set_id"), F.col("other_set_id"))
    return (
        salted_join(left, _add_other_prefix(members), ["group", "other_content"])
        .where((F.col("content") != F.col("other_content")) | (ids[0] < ids[1]))
        .select(
            F.least(*ids).alias("set_id"),
            F.greatest(*ids).alias("other_id"),
            "group",
            "shared",
            "similarity",
        )
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "group" else f"other_{name}" for name in df.columns)
    )
