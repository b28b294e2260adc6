"""Shared inputs for the query entry points."""

from pyspark.sql import DataFrame

from deckwright.plans import staging
from deckwright.sources.database import Database
from deckwright.sources.warehouse import Warehouse

# Used by single-commander queries when no commander is specified.
DEFAULT_COMMANDER = "Ysmerane, Keeper of Lanterns"


def read_recommendations(tables: Database) -> DataFrame:
    """Build the intermediate recommendations model from the stored commanders and their lists."""
    return staging.build_recommendations(
        *tables.read_all("commanders", "commander_lists", "list_types")
    )


def get_seeded_warehouse(
    tables: Database, table_name: str, path: str | None
) -> Warehouse:
    """Return the warehouse at `path`, seeding `table_name` from the source if it is missing."""
    warehouse = Warehouse.at(tables.spark, path)
    if not warehouse.table(table_name).exists():
        warehouse.table(table_name).replace(tables.read(table_name))
    return warehouse
