"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new rows, so an interrupted job loses the
data. Instead, rows are staged in a new directory and committed by a numbered manifest listing the
table's directories. Readers use the latest manifest, so they see a consistent snapshot and never
an incomplete write. Only one writer per table is supported at a time.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from deckwright.errors import MissingTableError
from deckwright.operators.reshape import union_by_name
from deckwright.sources.locations import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. `batch_id` is the last micro-batch it includes."""

    number: int
    folders: list[str]
    schema: dict
    batch_id: int | None


@dataclass(frozen=True)
class Table:
    """A versioned table at `location`, partitioned by the `partition_by` columns."""

    location: Location
    partition_by: Sequence[str] = ()

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        manifest = (self.location / "versions").last_match("*.json")
        return TableVersion(**json.loads(manifest.read_text())) if manifest else None

    def exists(self) -> bool:
        return self.current() is not None

    def require_current(self) -> TableVersion:
        version = self.current()
        if version is None:
            raise MissingTableError(f"No table has been written to {self.location.uri}")
        return version

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.rows_of(self.require_current())

    def replace(self, df: DataFrame) -> DataFrame:
        """Atomically overwrite the table and read it back. `df` may be derived from this table."""
        return self.commit(self.prepare(df))

    def prepare(
        self, df: DataFrame, keep: Sequence[str] = (), batch_id: int | None = None
    ) -> TableVersion:
        """Stage the next version from `df` and the directories in `keep`, without committing it."""
        previous = self.current()
        version_number = previous.number + 1 if previous else 1
        folder = f"{version_number:010d}-{uuid.uuid4().hex}"
        partition_cols = dict(
            _get_partition_column(df, name) for name in self.partition_by
        )
        writer = df.withColumns(partition_cols).write.partitionBy(*partition_cols)
        writer.parquet((self.location / "data" / folder).uri, compression="zstd")
        return TableVersion(
            version_number, [*keep, folder], df.schema.jsonValue(), batch_id
        )

    def commit(self, version: TableVersion) -> DataFrame:
        """Commit a staged version and read it back. Fails if another writer committed first."""
        manifest = self.location / "versions" / f"{version.number:010d}.json"
        manifest.create_text(json.dumps(asdict(version)))
        log.info("Wrote version %d of %s", version.number, self.location.uri)
        return self.rows_of(version)

    def unused_folders(self) -> list[Location]:
        """List directories left by superseded versions and interrupted writes, for cleanup."""
        version = self.current()
        if version is None:
            return []
        return [
            folder
            for folder in (self.location / "data").children()
            if folder.name not in version.folders
            and folder.name < f"{version.number + 1:010d}"
        ]

    def rows_of(self, version: TableVersion) -> DataFrame:
        """Read the data directories listed in `version`."""
        schema = StructType.fromJson(version.schema)
        reader = self.location.spark.read.schema(schema)
        # Partition discovery handles one root directory at a time and puts partition columns last.
        dfs = [
            reader.parquet((self.location / "data" / name).uri)
            for name in version.folders
        ]
        return union_by_name([df.to(schema.toNullable()) for df in dfs])


def _get_partition_column(df: DataFrame, name: str) -> tuple[str, Column]:
    """Return the name and expression of the partition column for `name`.

    String columns are partitioned by hash because directory names cannot be empty or too long.
    The original values stay in the data files.
    """
    if isinstance(df.schema[name].dataType, StringType):
        return f"{name}_hash", F.hash(name)
    return name, F.col(name)
