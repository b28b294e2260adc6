"""Publish the loaded tables to the local and cloud destinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.reshape import union_by_name
from deckwright.plans.cards import deduplicate_cards
from deckwright.sources.database import Database
from deckwright.sources.warehouse import Destinations, overwrite_in_warehouses

# Maps each published table to the column used for the report's distinct key count.
_TABLE_KEYS = {
    "oracle_cards": "oracle_id",
    "commanders": "oracle_id",
    "commander_lists": "parent_id",
}


def publish(
    source: Database, destinations: Destinations, destination: str = "both"
) -> DataFrame:
    """Overwrite the three loaded tables in each destination, then read back row and key counts.

    Local writes finish before cloud writes begin. Each table is replaced atomically.
    """
    warehouses = destinations.select(destination)
    tables = {name: source.read_as_stored(name) for name in _TABLE_KEYS}
    tables["oracle_cards"] = deduplicate_cards(tables["oracle_cards"])
    overwrite_in_warehouses(warehouses.values(), **tables)
    return union_by_name(
        [
            _compute_table_stats(warehouse.table(name).read(), label, name)
            for label, warehouse in warehouses.items()
            for name in tables
        ]
    )


def _compute_table_stats(df: DataFrame, destination: str, table_name: str) -> DataFrame:
    return df.select(
        F.lit(destination).alias("destination"),
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(_TABLE_KEYS[table_name]).alias("key_count"),
    )
