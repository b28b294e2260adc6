"""Sketch-based approximate aggregations that use fixed memory regardless of row count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^13 registers give a standard error of about 1.2%; small counts are exact.
_HLL_BITS = 13

_MERGE_GROUPS = 256


def estimate_distinct(value: Column) -> Column:
    """Return an aggregate that estimates the distinct non-null count using HyperLogLog."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _HLL_BITS))


def find_heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values found in at least `min_support` of non-null rows, with `estimate` and `total`.

    Regardless of row order, no value below half that fraction is reported, and the estimation
    error is at most a quarter of it. Per-task sketches are merged in two stages to keep the final
    merge small for any number of tasks.
    """
    # A frequent-items sketch tracking m items has an error below 4/m of the row count.
    max_tracked = F.lit(math.ceil(16 / min_support))
    max_reported = F.lit(math.ceil(2 / min_support))
    partial_sketches = (
        df.filter(F.col(column).isNotNull())
        .select(column, (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant: otherwise an empty partition would emit a sketch Spark cannot serialize.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_reported)
    estimates = merged.select(F.inline(top_items).alias(column, "estimate"), "total")
    return estimates.filter(F.col("estimate") >= 0.75 * min_support * F.col("total"))
