"""Staging models, marts, and the jobs that build and publish them."""

from pyspark.sql import DataFrame, SparkSession

from deckwright.jobs.models import model_sizes, run_models
from deckwright.jobs.publish import publish
from deckwright.jobs.refresh import refresh
from deckwright.plans import marts, staging
from deckwright.queries.inputs import read_recommendations
from deckwright.sources.database import Database, Folders
from deckwright.sources.warehouse import Destinations, Warehouse


def stage_oracle_cards(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return one row per card, with the columns used by downstream models."""
    return staging.build_staged_cards(Database(spark, data_dir).read("oracle_cards"))


def stage_commanders(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return every commander row with its card attributes.

    Attributes are joined on `oracle_id` and are null for commanders with no matching card.
    """
    commanders, cards = Database(spark, data_dir).read_all("commanders", "oracle_cards")
    return staging.build_staged_commanders(commanders, cards)


def stage_recommendation_lists(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the 12 recommendation lists as one dataset, tagged by list type.

    One row per entry in a known list. Orphaned entries and duplicate cards are retained.
    """
    entries, list_types = Database(spark, data_dir).read_all(
        "commander_lists", "list_types"
    )
    return staging.build_staged_lists(entries, list_types).drop("priority")


def commander_card_inclusion(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return every recommendation with its commander and inclusion rate, including duplicate cards.

    This is the intermediate model. The rate is null unless the eligible deck count is positive.
    """
    return read_recommendations(Database(spark, data_dir)).drop(*staging.TIE_BREAKERS)


def build_card_recommendations(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Overwrite and return the card mart: the top-ranked entry per commander and card.

    Entries are ranked by highest synergy, then lowest list priority value, then earliest position.
    Cost, rules text and rarity are joined by name. Rows are stored by commander, best card first.
    """
    tables = Database(spark, data_dir)
    mart = marts.build_card_mart(
        read_recommendations(tables), tables.read("oracle_cards")
    )
    return Warehouse.at(spark, warehouse).table("card_recommendations").replace(mart)


def build_commander_recommendations(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Overwrite and return the commander mart: card attributes, popularity and list aggregates.

    One row per commander, with or without lists, stored by descending popularity. Counts are of
    distinct cards, while average synergy is computed over all entries.
    """
    tables = Database(spark, data_dir)
    commanders, cards = tables.read_all("commanders", "oracle_cards")
    mart = marts.build_commander_mart(read_recommendations(tables), commanders, cards)
    return (
        Warehouse.at(spark, warehouse).table("commander_recommendations").replace(mart)
    )


def run_transform_models(
    spark: SparkSession,
    data_dir: Folders,
    *,
    cards_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Build all 17 models, make them queryable by name, and return their sizes.

    Set `cards_dir` if the card database is stored separately from the enrichment tables.
    """
    card_database = Database(spark, cards_dir or data_dir)
    enrichment_database = Database(spark, data_dir)
    list_types = enrichment_database.read("list_types")
    target = Warehouse.at(spark, warehouse)
    return model_sizes(
        run_models(card_database, enrichment_database, list_types, target)
    )


def refresh_raw_to_marts(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild every table from the raw inputs, and return the commander mart.

    Card loading, enrichment and models run in order, each reading the previous stage's output.
    Commanders missing a lookup are quarantined in `commanders_set_aside` and excluded from marts.
    """
    destinations = Destinations.at(spark, warehouse)
    refresh(Database(spark, data_dir), destinations, "local")
    return destinations.local.table("commander_recommendations").read()


def publish_to_destinations(
    spark: SparkSession,
    data_dir: Folders,
    *,
    warehouse: str | None = None,
    cloud: str | None = None,
    destination: str = "both",
) -> DataFrame:
    """Overwrite the loaded tables in each destination, then read back and return their row counts.

    `destination` is `local`, `cloud` or `both`. One row per destination and table.
    """
    return publish(
        Database(spark, data_dir), Destinations.at(spark, warehouse, cloud), destination
    )
