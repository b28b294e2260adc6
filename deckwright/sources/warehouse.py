"""Job output locations: a warehouse of four databases, and the local and cloud destinations."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deckwright.errors import ConfigurationError
from deckwright.session import new_run_folder
from deckwright.sources.database import Database
from deckwright.sources.locations import Location
from deckwright.sources.tables import Table

DATABASES = {
    "cards": ("oracle_cards", "card_changes", "card_history"),
    "enrichment": (
        "commanders",
        "commander_lists",
        "commanders_set_aside",
        "owed_lookups",
    ),
    "marts": (
        "card_recommendations",
        "commander_recommendations",
        "deck_recommendation_lists",
    ),
    "quarantine": ("rejected_card_documents", "invalid_list_rows"),
}
_DATABASE_BY_TABLE = {
    table: database for database, tables in DATABASES.items() for table in tables
}

# Partition by field so that reading one list only touches the Parquet footers of other fields.
_PARTITION_BY = {"commander_lists": ("field",)}

DESTINATION_CHOICES = {
    "local": ("local",),
    "cloud": ("cloud",),
    "both": ("local", "cloud"),
}


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root, laid out as `<root>/<database>/<table>`."""

    root: Location

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> "Warehouse":
        """Return the warehouse at `path`, or a new one in the session's shared directory."""
        return cls(Location(spark, str(path or new_run_folder(spark, "warehouse"))))

    def table(self, name: str) -> Table:
        return Table(
            self.root / _DATABASE_BY_TABLE[name] / name, _PARTITION_BY.get(name, ())
        )

    def database(self, name: str) -> Database:
        """Return a read-only handle to one of `DATABASES`."""
        return Database(self.root.spark, (self.root / name).uri)

    def written_tables(self) -> dict[str, Table]:
        return {
            name: self.table(name)
            for name in _DATABASE_BY_TABLE
            if self.table(name).exists()
        }

    def replace(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite a group of related tables and read them back.

        All tables are staged in parallel before being committed in the given order, so a failure
        during staging leaves every table unchanged.
        """
        futures = []
        with ThreadPoolExecutor(len(tables)) as pool:
            for name, df in tables.items():
                prepare = inheritable_thread_target(self.root.spark)(
                    self.table(name).prepare
                )
                futures.append(pool.submit(prepare, df))
        versions = [future.result() for future in futures]
        return {
            name: self.table(name).commit(version)
            for name, version in zip(tables, versions)
        }


@dataclass(frozen=True)
class Destinations:
    """Load targets: the local working warehouse and the published cloud copy."""

    local: Warehouse
    cloud: Warehouse

    @classmethod
    def at(
        cls, spark: SparkSession, local: str | None = None, cloud: str | None = None
    ) -> "Destinations":
        return cls(Warehouse.at(spark, local), Warehouse.at(spark, cloud))

    def select(self, destination: str = "both") -> dict[str, Warehouse]:
        """Return the warehouses for `destination`, keyed by name with local first."""
        if destination not in DESTINATION_CHOICES:
            choices = ", ".join(DESTINATION_CHOICES)
            raise ConfigurationError(
                f"Unknown destination {destination!r}; choose from {choices}"
            )
        return {name: getattr(self, name) for name in DESTINATION_CHOICES[destination]}

    def home(self, destination: str = "both") -> Warehouse:
        """Return the warehouse downstream stages read: local, unless only cloud is selected."""
        return next(iter(self.select(destination).values()))


def overwrite_in_warehouses(
    warehouses: Iterable[Warehouse], **tables: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite `tables` in each warehouse in turn and return them as read from the last one.

    The DataFrames are computed once; each subsequent warehouse copies the previous one's output.
    """
    for warehouse in warehouses:
        tables = warehouse.replace(**tables)
    return tables
