"""Equi-joins and repartitioning for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from deckwright.session import materialize, get_parallelism

MAX_BROADCAST_BYTES = 64 << 20


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, on, how)`, but let adaptive query execution (AQE) split hot keys.

    AQE broadcasts a side that turns out to be small, and splits partitions whose size exceeds the
    skew thresholds. However, it skips splitting when the join shares its partitioning with an
    adjacent operator, such as an aggregation on the join key just before or after it. That applies
    to most joins here. A redundant join condition, which repeats a key in a form the optimizer does
    not recognize, forces the join to use its own shuffles. Filters on the key are still pushed
    down to both sides. For unique keys, a plain join is cheaper.

    `how` is `inner`, `left`, `left_semi` or `left_anti`; put the skewed side on the left.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key) == F.col(right_aliases[key]) for key in keys]
    condition.append(
        _hide_from_optimizer(keys[0]) == _hide_from_optimizer(right_aliases[keys[0]])
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def materialize_lookup(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the right side of a join and add a broadcast hint if it is small enough.

    AQE only learns a computed side's size once the other side is also being shuffled. Estimating
    the size up front avoids that shuffle. Above `max_bytes`, a sort-merge join is used instead.
    """
    materialized = materialize(rows)
    size_bytes = (
        materialized.select(F.sum(_estimate_row_bytes(materialized.schema))).first()[0]
        or 0
    )
    return materialized.hint("broadcast" if size_bytes <= max_bytes else "merge")


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_salt: int = 256
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, where the output is larger than the input.

    AQE only considers input sizes, so it cannot detect this fan-out. On each side, a key's rows are
    hashed into as many salt buckets as needed and replicated across the other side's buckets. Each
    task then processes at most about `rows_per_salt` rows per key from each side at a time.
    """
    sides = {"_left": left, "_right": right}
    left_salt_counts, right_salt_counts = (
        rows.groupBy(*on).agg(F.ceil(F.count("*") / rows_per_salt).alias(side))
        for side, rows in sides.items()
    )
    salt_counts = left_salt_counts.join(right_salt_counts, list(on))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        return (
            skew_join(sides[side], salt_counts, on)
            .withColumn(side, F.pmod(F.xxhash64(*sides[side].columns), F.col(side)))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
        )

    keys = [*on, *sides]
    salted_left = salt_and_replicate("_left", "_right").repartition(
        get_parallelism(left.sparkSession), *keys
    )
    return salted_left.join(salt_and_replicate("_right", "_left"), keys).drop(*sides)


def flag_matches(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose key is in `lookup`, without duplicating rows."""
    keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(rows, lookup_keys, keys, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows with equal `keys`, splitting hot keys across multiple partitions.

    A subsequent aggregation then combines almost all rows map-side. As in `skew_join`, the keys
    are hidden from the optimizer, which would otherwise keep a hot key in a single partition.
    """
    if not keys:
        return rows
    return (
        rows.withColumn("_keys", F.xxhash64(*keys))
        .hint("rebalance", "_keys")
        .drop("_keys")
    )


def assign_salt_buckets(
    rows: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    counts: DataFrame,
    bucket_size: int,
) -> DataFrame:
    """Add a salt column, `share`, that splits each `key` into buckets of about `bucket_size`.

    A key's rows with equal `salt_cols` stay in the same bucket. `counts` has `key` and a `count`,
    which is summed per key. Null keys are treated like any other key.
    """
    bucket_counts = counts.groupBy(F.xxhash64(key).alias("_key")).agg(
        F.ceil(F.sum("count") / bucket_size).alias("_parts")
    )
    hot_keys = materialize_lookup(bucket_counts.filter(F.col("_parts") > 1))
    joined = skew_join(
        rows.withColumn("_key", F.xxhash64(key)), hot_keys, "_key", "left"
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(*salt_cols), F.col("_parts")))
    return joined.select(*rows.columns, salt.alias("share"))


def _hide_from_optimizer(key: str) -> Column:
    return F.greatest(key, key)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate in-memory row size: 8 bytes per row and per field, plus non-numeric fields as text."""
    non_numeric_cols = [
        field.name for field in schema if not isinstance(field.dataType, NumericType)
    ]
    lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in non_numeric_cols
    )
    return sum(lengths, F.lit(8 * (len(schema) + 1)))
