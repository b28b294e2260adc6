"""Deterministic keys and names that are stable across reruns and executor failures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARENT_TABLE = "commanders"
NESTING_SEPARATOR = "__"


def surrogate_key(table: str, *natural_key: str) -> Column:
    """Hash the table name and natural key columns into a 128-bit surrogate key."""
    parts = F.array(F.lit(table), *(F.col(name).cast("string") for name in natural_key))
    return F.substring(F.sha2(F.to_json(parts), 256), 1, 32)


def normalize_header(header: Column) -> Column:
    """Normalize a section header for table names: `Mana Artifacts` becomes `mana_artifacts`."""
    return F.replace(F.lower(header), F.lit(" "), F.lit("_"))


def child_table_name(field: Column, header: Column) -> Column:
    """Build a list's child table name: `commanders__<field>__<header>`."""
    return F.concat_ws(NESTING_SEPARATOR, F.lit(PARENT_TABLE), field, header)
