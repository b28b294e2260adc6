"""Resolve source tables by name and read them with their declared schemas."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deckwright.errors import MissingTableError
from deckwright.sources.list_types import STANDARD_LISTS
from deckwright.sources.locations import Location
from deckwright.sources.schemas import SOURCE_SCHEMAS
from deckwright.sources.tables import Table

Folders = str | os.PathLike | Sequence[str | os.PathLike]

# Caps the micro-batch size, which limits the work lost when a stream is interrupted.
FILES_PER_BATCH = 10_000


class Database:
    """Read-only access to tables in one or more folders; earlier folders take precedence.

    A table is a Parquet file or folder named `<name>.parquet`, or a `Table` named `<name>`.
    """

    def __init__(self, spark: SparkSession, folders: Folders):
        paths = [folders] if isinstance(folders, (str, os.PathLike)) else folders
        self.spark = spark
        self.folders = [Location(spark, os.fspath(path)) for path in paths]

    def read(self, name: str) -> DataFrame:
        """Read the declared columns of the source table `name`."""
        schema = SOURCE_SCHEMAS[name]
        if name == "list_types" and name not in self:
            return self.spark.createDataFrame(STANDARD_LISTS, schema).hint("broadcast")
        source = self._find(name)
        if isinstance(source, Table):
            return source.read().select(*schema.names)
        return self.spark.read.schema(schema).parquet(source.uri)

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read multiple source tables in the given order."""
        return [self.read(name) for name in names]

    def read_as_stored(self, name: str) -> DataFrame:
        """Read any table with its stored schema instead of a declared one."""
        source = self._find(name)
        return (
            source.read()
            if isinstance(source, Table)
            else self.spark.read.parquet(source.uri)
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the source table `name` as a stream of existing and newly arriving files."""
        source = self._find(name)
        if isinstance(source, Table):
            raise MissingTableError(f"A stream needs the landing folder {name}.parquet")
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files that arrive with a timestamp more than a week old.
        reader = reader.option("maxFileAge", "36500d")
        if source.is_file():
            # The streaming file source accepts a folder or a glob, but not a single file path.
            return reader.parquet(source.uri.removesuffix(".parquet") + "{.parquet}")
        return reader.parquet(source.uri)

    def __contains__(self, name: str) -> bool:
        return self._search(name) is not None

    def _search(self, name: str) -> Table | Location | None:
        for folder in self.folders:
            parquet_location = folder / f"{name}.parquet"
            table = Table(folder / name)
            if parquet_location.exists():
                return parquet_location
            if table.exists():
                return table
        return None

    def _find(self, name: str) -> Table | Location:
        source = self._search(name)
        if source is None:
            searched_paths = ", ".join(folder.uri for folder in self.folders)
            raise MissingTableError(f"There is no table {name} in {searched_paths}")
        return source
