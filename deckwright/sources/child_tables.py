"""Access to per-list child tables, named `commanders__<field>__<header>`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from deckwright.errors import ConfigurationError
from deckwright.functions.keys import NESTING_SEPARATOR, PARENT_TABLE
from deckwright.operators.reshape import conform_to_schema, union_by_name
from deckwright.sources.database import Database
from deckwright.sources.list_types import ListType
from deckwright.sources.schemas import BIGINT, ENTRY_FIELDS, STRING, struct


def child_table(commander_lists: DataFrame, table_name: str) -> DataFrame:
    """Filter the combined child table to the list identified by `table_name`."""
    parts = table_name.split(NESTING_SEPARATOR, 2)
    if len(parts) != 3 or parts[0] != PARENT_TABLE:
        raise ConfigurationError(
            f"{table_name!r} is not of the form commanders__<field>__<header>"
        )
    _, field, header = parts
    matches_list = (F.col("field") == field) & (F.col("header") == header)
    return commander_lists.filter(matches_list).drop("field", "header")


def union_child_tables(
    database: Database, list_types: Sequence[ListType], **extra_columns: DataType
) -> DataFrame:
    """Union separately stored child tables, tagging each row with its list type.

    Schemas inferred per table by another loader can drift. Columns are matched by name and cast to
    their declared types; missing columns are null and undeclared ones are kept. Lists without a
    table are skipped. `extra_columns` declares additional columns that the result must have.
    """
    schema = struct(
        parent_id=STRING,
        recommendation_type=STRING,
        list_idx=BIGINT,
        **ENTRY_FIELDS,
        **extra_columns,
    )
    child_dfs = [
        database.read_as_stored(list_type.child_table).withColumn(
            "recommendation_type", F.lit(list_type.recommendation_type)
        )
        for list_type in list_types
        if list_type.child_table in database
    ]
    if not child_dfs:
        return database.spark.createDataFrame([], schema)
    return union_by_name([conform_to_schema(df, schema) for df in child_dfs])
