"""Per-group ranking that avoids sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deckwright.session import materialize

SortOrder = Sequence[Column | str]

# Spark only applies a window group limit before the shuffle for limits up to this threshold.
_MAX_WINDOW_GROUP_LIMIT = 1000

# Maximum group size to sort in a single task.
ROWS_PER_TASK = 50_000


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in the int column `rank_col`.

    Each task shuffles at most `k` rows per group, regardless of group size.
    """
    if k > _MAX_WINDOW_GROUP_LIMIT:
        ranked = number_rows(df, keys, order_by, rank_col).filter(F.col(rank_col) <= k)
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row of each group. Null keys are grouped like any other value."""
    return top_k(df, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    rank_col: str = "place",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a 1-based bigint row number per group, or over the whole table if `keys` is empty."""
    return add_running_totals(df, keys, order_by, {rank_col: F.lit(1)}, rows_per_task)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amounts: Mapping[str, Column],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a running total column for each named expression in `amounts`.

    Uses a plain window if `keys` is given and no group exceeds `rows_per_task`, and
    `add_running_total` otherwise.
    """
    if keys:
        df = materialize(df)
        group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
        if (group_sizes.select(F.max("_rows")).first()[0] or 0) <= rows_per_task:
            window = _cumulative_window(keys, order_by)
            return df.withColumns(
                {name: F.sum(col).over(window) for name, col in amounts.items()}
            )
    for total_col, amount in amounts.items():
        df = add_running_total(df, keys, order_by, amount, total_col)
    return df


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    total_col: str,
) -> DataFrame:
    """Add `total_col`, the cumulative sum of `amount` per group, including the current row.

    Rows are range-partitioned in sort order so that a large group spans many tasks. Each partition
    is summed independently, then offset by the group's totals from earlier partitions. Range
    boundaries are sampled, so the data is materialized to keep them the same for both steps.
    """
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_group": group_key, "_range": F.spark_partition_id(), "_amount": amount}
        )
    )
    range_keys = ["_group", "_range"]
    offset_window = Window.partitionBy("_group").orderBy("_range")
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            *range_keys,
            (F.sum("_sum").over(offset_window) - F.col("_sum")).alias("_offset"),
        )
        .filter(F.col("_offset") != 0)
    )
    return (
        partitioned.withColumn(
            total_col, F.sum("_amount").over(_cumulative_window(range_keys, order_by))
        )
        .join(F.broadcast(offsets), range_keys, "left")
        .select(
            *df.columns, (F.col(total_col) + F.zeroifnull("_offset")).alias(total_col)
        )
    )


def _cumulative_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
