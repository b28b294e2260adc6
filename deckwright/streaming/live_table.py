"""Base class for merge-on-read live tables: each micro-batch appends a partial result.

This avoids rewriting the whole table on every batch. Streams have no watermark because late data
must never be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deckwright.errors import WriteConflictError
from deckwright.operators.joins import skew_join
from deckwright.session import SHUFFLE_PARTITIONS_KEY, new_run_folder, get_parallelism
from deckwright.sources.locations import Location
from deckwright.sources.tables import Table

# State is unbounded without a watermark, so store it on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable(ABC):
    """A table maintained from a stream. Reusing the same `folder` resumes from its checkpoint."""

    def __init__(self, changes: DataFrame, folder: str | None):
        spark = changes.sparkSession
        self.folder = Location(spark, str(folder or new_run_folder(spark, "stream")))
        self.table = Table(self.folder / "table")
        self._changes = changes

    @abstractmethod
    def part(self, batch: DataFrame) -> DataFrame:
        """Compute the partial result for one micro-batch, at the same grain as `combine`."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge several partial results into one equivalent partial result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` if given and with availableNow otherwise."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._changes.writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        with _use_state_store_defaults(self.folder.spark):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        if not self.table.exists():
            # No data has arrived yet, so apply an empty batch to initialize the table schema.
            self.apply(
                self.folder.spark.createDataFrame([], self._changes.schema), batch_id=-1
            )
        return self.read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping it if it was committed before a restart."""
        if has_batch(self.table, batch_id):
            # Spark only commits streaming state if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            append_and_compact(self.table, self.part(batch), batch_id, self.combine)

    def combined(self) -> DataFrame:
        """Read and merge all committed partial results."""
        version = self.table.require_current()
        df = self.table.rows_of(version)
        return self.combine(df) if len(version.folders) > 1 else df


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch has already been committed to `table`."""
    version = table.current()
    if version and version.batch_id > batch_id:
        raise WriteConflictError(
            f"{table.location.uri} is ahead of its stream's checkpoint"
        )
    return version is not None and version.batch_id == batch_id


def append_and_compact(
    table: Table,
    df: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Append `df` as a partial result, periodically compacting it with the most recent ones.

    Compaction follows the carry pattern of a binary counter. After n batches there are O(log n)
    partial results, and each row has been rewritten at most O(log n) times.
    """
    version = table.current()
    retained_dirs = (
        version.folders[: (version.number + 1).bit_count() - 1] if version else []
    )
    if version and (dirs_to_compact := version.folders[len(retained_dirs) :]):
        df = combine(
            df.unionByName(table.rows_of(replace(version, folders=dirs_to_compact)))
        )
    table.commit(table.prepare(df, retained_dirs, batch_id))


def get_latest_revisions(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with the highest `revision` for each `key`."""
    latest = df.groupBy(key).agg(F.max("revision").alias("revision"))
    return skew_join(df, latest, [key, "revision"], "left_semi")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if it has appeared in only one batch.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset state store configs, which a query copies on start."""
    defaults = {
        **STATE_STORE_DEFAULTS,
        SHUFFLE_PARTITIONS_KEY: str(get_parallelism(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
