"""Validation and parsing of JSON bodies, which may be null, empty, truncated or HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "_unparsed"
PARSER_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}


def is_json_object(body: Column) -> Column:
    """Check whether `body` is a single complete JSON object. Never returns null."""
    return F.json_object_keys(body).isNotNull()


def with_corrupt_record_field(schema: StructType) -> StructType:
    """Return `schema` plus the corrupt record field, where the parser stores malformed input."""
    return StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )


def parse_json_object(body: Column, schema: StructType) -> Column:
    """Parse `body` into a struct matching `schema`, or null if it is malformed.

    Returns a single-row generator, so it must be a top-level expression in a `select`. The
    generator blocks predicate pushdown; with a plain `from_json`, each filter would reparse `body`.
    """
    parsed = F.array(
        F.from_json(body, with_corrupt_record_field(schema), PARSER_OPTIONS)
    )
    valid = F.filter(parsed, lambda value: value[CORRUPT_RECORD_COLUMN].isNull())
    return F.explode_outer(
        F.transform(valid, lambda value: value.dropFields(CORRUPT_RECORD_COLUMN))
    )
