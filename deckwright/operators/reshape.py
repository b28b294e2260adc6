"""DataFrame reshaping: flattening structs and unioning tables with schema drift."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def iter_leaf_columns(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], Column, DataType]]:
    """Recursively yield the path, column and data type of each non-struct field in `schema`."""
    for field in schema.fields:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_columns(field.dataType, path)
        else:
            quoted_path = ".".join("`" + name.replace("`", "``") + "`" for name in path)
            yield path, F.col(quoted_path), field.dataType


def flatten(df: DataFrame, separator: str, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten structs into leaf columns, named by joining each field path with `separator`.

    Columns in `keep` come first and are left unchanged.
    """
    leaves = iter_leaf_columns(df.drop(*keep).schema)
    return df.select(
        *keep, *(column.alias(separator.join(path)) for path, column, _ in leaves)
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in `schema`, followed by any extra columns in `df`.

    Missing columns are filled with null. A value that cannot be cast fails the job.
    """
    input_columns = df.columns
    schema_columns = [
        (F.col(field.name) if field.name in input_columns else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema.fields
    ]
    return df.select(
        *schema_columns, *(name for name in input_columns if name not in schema.names)
    )
