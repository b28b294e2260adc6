"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

from deckwright.errors import ConfigurationError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings improve performance and display timestamps in UTC; they never affect results.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # Iterative jobs repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Lets Spark clean up checkpoints that are no longer referenced.
_CHECKPOINT_CLEANUP_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"


def build_session(
    app_name: str = "deckwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; `settings` and the cluster configuration override `SQL_DEFAULTS`."""
    conf = (
        SparkConf().setAppName(app_name).setIfMissing(_CHECKPOINT_CLEANUP_KEY, "true")
    )
    conf.setAll(list((settings or {}).items()))
    active_conf = SparkContext.getOrCreate(
        conf.setMaster(master) if master else conf
    ).getConf()
    defaults = {
        key: value
        for key, value in SQL_DEFAULTS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="deckwright-")
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for a run's output."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss.

    Checkpointing truncates lineage, so Spark is told to remove upstream shuffle files immediately.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    if original_setting == "true":
        return df.checkpoint()
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        # A DataFrame reads the setting at creation, so create a new one to pick it up.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_setting)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution cannot size by input.

    This applies to stateful streaming stages and stages that are compute-heavy for their input.
    Spark's default shuffle partition count is meant for clusters and is ignored in local mode.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return num_cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), num_cores)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
