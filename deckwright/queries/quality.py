"""Data quality checks and profiling for the loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwright.operators.profile import profile_columns
from deckwright.operators.reshape import union_by_name
from deckwright.plans import checks, inspection, quality
from deckwright.queries.inputs import read_recommendations
from deckwright.sources.database import Database, Folders
from deckwright.sources.list_types import load_list_types
from deckwright.sources.warehouse import Warehouse

_LOADED_TABLES = ("oracle_cards", "commanders", "commander_lists")
_LIST_TABLES = ("commanders", "commander_lists", "list_types")


def check_sources(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Run the key, value, referential integrity and range checks on the source tables.

    One row per check, whether it passed or failed. `jobs.checks.validate_sources` and the `check`
    command treat a failed check as an error.
    """
    return checks.run_source_checks(
        *Database(spark, data_dir).read_all("oracle_cards", *_LIST_TABLES)
    )


def card_key_conflicts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find duplicate card and commander IDs, and names shared by multiple cards.

    One row per key value that would cause join fan-out; empty if there are no conflicts.
    """
    return quality.find_key_conflicts(
        *Database(spark, data_dir).read_all("oracle_cards", "commanders")
    )


def invalid_list_rows(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Quarantine and return invalid list entries, one row per violation.

    An entry is invalid if it lacks a commander, known list, name, rate or synergy, has a rate
    outside [0, 1], or duplicates a card in its list.
    """
    violations = checks.find_list_violations(
        *Database(spark, data_dir).read_all(*_LIST_TABLES)
    )
    return Warehouse.at(spark, warehouse).table("invalid_list_rows").replace(violations)


def unmatched_card_names(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find recommended names that the card mart cannot match to a card, and suggest likely matches.

    One row per unmatched name. A card is suggested if the names differ only in case, whitespace,
    Unicode normalization form or a second face.
    """
    tables = Database(spark, data_dir)
    return quality.find_unmatched_names(
        read_recommendations(tables), tables.read("oracle_cards")
    )


def legality_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find cards that are incorrectly included in or missing from the card table.

    One row per card where the table is inconsistent with the card's latest document.
    """
    cards, documents = Database(spark, data_dir).read_all(
        "oracle_cards", "card_documents"
    )
    return quality.find_legality_mismatches(cards, documents)


def conflicting_list_scores(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find cards whose metrics conflict across a commander's lists.

    One row per commander and card, with the lists and the range of each metric. The card mart
    keeps only one of these values.
    """
    tables = Database(spark, data_dir)
    list_types = load_list_types(tables.read("list_types"))
    return quality.find_score_conflicts(read_recommendations(tables), list_types)


def table_inventory(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the enrichment tables and their sizes, compared against the tables the models expect.

    One row for the commanders and one per child table: `expected`, `unexpected` or `missing`.
    """
    return inspection.compute_table_sizes(
        *Database(spark, data_dir).read_all(*_LIST_TABLES)
    )


def column_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Profile the data type, null count and distinct count of every column in the loaded tables.

    One row per table and column, with exact counts. Nested fields are identified by dotted path.
    """
    tables = Database(spark, data_dir)
    return union_by_name(
        [
            profile_columns(tables.read(name)).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name in _LOADED_TABLES
        ]
    )


def sample_list_rows(
    spark: SparkSession, data_dir: Folders, *, limit: int = 5
) -> DataFrame:
    """Return a deterministic sample of up to `limit` rows from each child table."""
    return inspection.get_first_list_rows(
        Database(spark, data_dir).read("commander_lists"), limit
    )


def discover_child_tables(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the section headers in provider responses and flag those the models do not read.

    One row per field and raw header. Where `is_read` is false, the entries are loaded but never
    reach a mart.
    """
    responses, list_types = Database(spark, data_dir).read_all(
        "lookup_responses", "list_types"
    )
    return inspection.summarize_response_sections(responses, list_types)


def card_document_schema_drift(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count document keys per download to detect added and removed keys.

    One row per download and top-level key seen in any download, with a count of 0 where absent.
    """
    return inspection.count_document_keys(
        Database(spark, data_dir).read("card_documents")
    )
