"""Card document I/O for the two download formats: JSON Lines and JSON arrays."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deckwright.functions.bodies import (
    PARSER_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    with_corrupt_record_field,
)
from deckwright.operators.joins import skew_join
from deckwright.sources.locations import Location
from deckwright.sources.schemas import BIGINT, CARD_BODY_SCHEMA, STRING, struct

_LINE_SCHEMA = struct(line_id=BIGINT, card=CARD_BODY_SCHEMA)
_LINES_PER_FILE = 20_000

# Spark's file readers ignore folders whose names start with an underscore.
_INDEX_PATH = "_index/downloads"


def write_json_lines(documents: DataFrame, folder: str) -> int:
    """Write raw documents to a new `folder` as JSON Lines and return the number written.

    Each line wraps one body, valid or not, with its `line_id`. Unlike in a single JSON array, a
    malformed document corrupts only its own line. Gzip files are not splittable, so each is kept
    small enough for a single task.
    """
    # Valid JSON only has line breaks between tokens, where they can safely become spaces.
    body = F.coalesce("body", F.lit(""))
    for line_break in "\r\n":
        body = F.replace(body, F.lit(line_break), F.lit(" "))
    line = F.concat(
        F.lit('{"line_id":'), "line_id", F.lit(',"card":'), body, F.lit("}")
    )
    observation = Observation()
    lines = documents.select(line).observe(observation, F.count("*").alias("lines"))
    lines.write.option("maxRecordsPerFile", _LINES_PER_FILE).text(
        folder, compression="gzip"
    )
    return observation.get["lines"]


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines documents as `line_id` and a `card` struct, dropping corrupt records."""
    lines = (
        spark.read.schema(with_corrupt_record_field(_LINE_SCHEMA))
        .options(**PARSER_OPTIONS)
        .json(folder)
    )
    return lines.filter(F.col(CORRUPT_RECORD_COLUMN).isNull()).drop(
        CORRUPT_RECORD_COLUMN
    )


def download_key(uri: Column) -> Column:
    """Hash a download URI into a partition key; a raw URI may be empty or too long for a folder."""
    return F.concat(F.lit("h"), F.sha2(uri, 224))


def write_download_index(uris: DataFrame, folder: str) -> None:
    """Write the index that maps each partition of a bulk file folder to its `download_uri`."""
    index = uris.select(
        download_key(F.col("download_uri")).alias("download"), "download_uri"
    )
    index.distinct().write.parquet(
        (Location(uris.sparkSession, folder) / _INDEX_PATH).uri
    )


def read_json_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the service's bulk files, one JSON array each, as `download_uri` and `card`.

    For files in a `download=<key>` partition, `download_uri` is looked up in the folder's index;
    for other files it is null. Each file is read by a single task, so large downloads should be
    split into many files. A corrupt file fails the job, since skipping it would silently drop all
    its cards. `line_id` orders documents by file name, then by position within the file.
    """
    schema = StructType([*CARD_BODY_SCHEMA.fields, *struct(download=STRING).fields])
    documents = spark.read.schema(schema).json(folder, multiLine=True, mode="FAILFAST")
    line_id = F.struct("_metadata.file_path", F.monotonically_increasing_id()).alias(
        "line_id"
    )
    cards = documents.select(
        line_id, "download", F.struct(*CARD_BODY_SCHEMA.names).alias("card")
    )
    index = Location(spark, folder) / _INDEX_PATH
    if index.exists():
        uris = spark.read.schema(struct(download=STRING, download_uri=STRING)).parquet(
            index.uri
        )
        cards = skew_join(cards, uris, "download", "left")
    else:
        cards = cards.withColumn("download_uri", F.lit(None).cast(STRING))
    return cards.select("line_id", "download_uri", "card")
