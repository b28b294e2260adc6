"""Exact column statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from deckwright.operators.reshape import iter_leaf_columns


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each leaf column in one scan: type, row/null/distinct counts and max string length.

    Cells are unpivoted to (column, value) rows and partially aggregated before the shuffle, so
    low-cardinality columns are cheap and high-cardinality columns are spread across all tasks.
    """
    leaves = list(iter_leaf_columns(df.schema))
    cells = df.select(
        F.posexplode(
            F.array(*(_cast_to_string(value, dtype) for _, value, dtype in leaves))
        )
    ).toDF("position", "value")
    value, frequency = F.col("value"), F.col("count")
    # Add a zero-count row per column so that every column is reported even for an empty table.
    placeholders = df.sparkSession.range(0, len(leaves), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None).cast("string"), F.lit(0).cast("long")
    )
    statistics = (
        cells.groupBy("position", "value")
        .count()
        .union(placeholders)
        .groupBy("position")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    column_name = F.lit([".".join(path) for path, _, _ in leaves])[F.col("position")]
    data_type = F.lit([dtype.simpleString() for _, _, dtype in leaves])[
        F.col("position")
    ]
    return statistics.select(
        column_name.alias("column_name"),
        data_type.alias("data_type"),
        "row_count",
        "null_count",
        "distinct_count",
        F.when(data_type == "string", F.col("max_length")).alias("max_length"),
    )


def _cast_to_string(value: Column, dtype: DataType) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so the two count as the same value.
    return (value + 0.0 if isinstance(dtype, (DoubleType, FloatType)) else value).cast(
        "string"
    )
