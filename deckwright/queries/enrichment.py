"""Commander enrichment from provider lookups, and lookup monitoring reports."""

from pyspark.sql import DataFrame, SparkSession

from deckwright.jobs.enrichment import (
    enrich,
    merge_lists,
    plan_resumption,
    replace_lists,
)
from deckwright.plans import lookup_health
from deckwright.plans.cards import filter_commander_cards
from deckwright.plans.enrichment import flatten_statistics
from deckwright.queries.inputs import get_seeded_warehouse
from deckwright.sources.database import Database, Folders
from deckwright.sources.list_types import get_list_fields, get_required_fields
from deckwright.sources.schemas import ENRICHMENT_FIELDS, ENTRY_FIELDS
from deckwright.sources.warehouse import Destinations, Warehouse


def select_commanders(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the cards that are eligible to be commanders.

    One row per card whose commander flag is true. Fails if the card table lacks that flag.
    """
    cards = Database(spark, data_dir).read_as_stored("oracle_cards")
    return filter_commander_cards(
        cards, "name", "mana_cost", "type_line", "edhrec_rank"
    )


def enrich_commanders(
    spark: SparkSession,
    data_dir: Folders,
    *,
    warehouse: str | None = None,
    cloud: str | None = None,
    destination: str = "both",
    strict: bool = False,
) -> DataFrame:
    """Overwrite the commanders and child rows, and return each commander's 13 response bodies.

    Unlike the underlying job, this quarantines incomplete commanders unless `strict` is set.
    """
    tables = Database(spark, data_dir)
    destinations = Destinations.at(spark, warehouse, cloud)
    enrich(tables, tables, destinations, destination, strict)
    commanders = destinations.home(destination).table("commanders").read()
    return commanders.select(
        "oracle_id", "name", "row_id", "load_id", *ENRICHMENT_FIELDS
    )


def normalize_commander_lists(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the child table with one row per list entry; unknown headers get a null list type.

    Each list comes from its latest successful response. Stored rows have a row key and a parent
    key, and `sources.child_tables.child_table` reads them as `commanders__<field>__<header>`.
    """
    tables = Database(spark, data_dir)
    entries = replace_lists(tables, tables, Warehouse.at(spark, warehouse))
    return entries.join(tables.read("list_types"), ["field", "header"], "left").select(
        "oracle_id", "field", "header", "list_idx", "recommendation_type", *ENTRY_FIELDS
    )


def merge_commander_lists(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Upsert the lists fetched by the latest run, replacing each in full, and return all lists.

    This makes a partial run usable. `origin` distinguishes newly fetched rows from existing ones.
    A warehouse with no child rows yet is seeded from the source table.
    """
    tables = Database(spark, data_dir)
    target = get_seeded_warehouse(tables, "commander_lists", warehouse)
    return merge_lists(tables.read("commanders"), tables, target).drop("row_id")


def flatten_commander_data(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Flatten each commander's nested statistics into top-level columns.

    One row per commander, using only its latest successful response. Missing values are null.
    """
    tables = Database(spark, data_dir)
    return flatten_statistics(
        tables.read_as_stored("oracle_cards"), tables.read("lookup_responses")
    )


def missing_enrichment_lookups(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return missing fields per commander; empty if and only if strict enrichment would succeed.

    One row per commander and field with no successful response in any run, with the attempt count
    and the outcome of the last attempt.
    """
    tables = Database(spark, data_dir)
    responses, list_types = tables.read_all("lookup_responses", "list_types")
    cards = tables.read_as_stored("oracle_cards")
    return lookup_health.find_missing_lookups(
        cards, responses, get_required_fields(list_types)
    )


def resume_enrichment_run(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Write and return the latest run's pending calls, so it can resume without duplicate calls.

    One row per commander name and lookup, marked `not_started`, `retry` or `exhausted`, with the
    latest successful response from an earlier run as a fallback.
    """
    tables = Database(spark, data_dir)
    return plan_resumption(tables, tables, Warehouse.at(spark, warehouse))


def lookup_retry_outcomes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count calls that succeeded on the first attempt, on a retry, or never, per run and lookup.

    A call groups all attempts for one run, commander and lookup. A response is successful if its
    status is 200 and its body is complete.
    """
    return lookup_health.summarize_retry_outcomes(
        Database(spark, data_dir).read("lookup_responses")
    )


def lookup_backoff_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Audit whether retries respected the backoff delay and only followed failed attempts.

    One row per run and attempt number, starting from the second attempt. Delays are in seconds.
    """
    return lookup_health.audit_retry_backoff(
        Database(spark, data_dir).read("lookup_responses")
    )


def synergy_drift(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the cards added, removed or moved in each list between its two latest fetches.

    One row per commander name, lookup and card, for lists fetched by at least two runs.
    """
    responses, list_types = Database(spark, data_dir).read_all(
        "lookup_responses", "list_types"
    )
    return lookup_health.compute_list_drift(responses, get_list_fields(list_types))
