"""Encode long values, such as names, as compact integers to reduce shuffle size."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.numbers import WORD_BITS
from deckwright.operators.joins import skew_join
from deckwright.session import materialize

# Wide enough to encode millions of values without a retry; shuffle compression drops unused bytes.
CODE_BITS = 48


@dataclass(frozen=True)
class Codes:
    """A dictionary encoding of `column` as unique bigints; `table` maps `_code` to `_value`.

    Codes are hashes, so encoding needs no join. The hash is verified to be collision-free first,
    so counts by code are exact. Codes do not preserve the sort order of their values.
    """

    column: str
    code: Column
    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str, bits: int = CODE_BITS) -> "Codes":
        """Build codes for the values in `df`, retrying with a new seed and more bits on collision."""
        value = F.col(column)
        distinct_values = materialize(
            df.select(column).filter(value.isNotNull()).distinct()
        )
        for seed in count():
            unused_bits = max(0, WORD_BITS - bits - 8 * seed)
            hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), value), unused_bits)
            table = distinct_values.select(hashed.alias("_code"), value.alias("_value"))
            if table.groupBy("_code").count().filter(F.col("count") > 1).count() == 0:
                return cls(column, F.when(value.isNotNull(), hashed), table)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the values this encoding was built from with their codes, preserving nulls."""
        return df.withColumn(self.column, self.code)

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the codes in `df` with their original values."""
        joined = skew_join(
            df.withColumn("_code", F.col(self.column)), self.table, "_code", "left"
        )
        return joined.withColumn(self.column, F.col("_value")).select(*df.columns)
