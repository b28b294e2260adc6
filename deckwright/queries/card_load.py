"""Entry points for loading cards from bulk downloads and reporting on those downloads."""

from pyspark.sql import DataFrame, SparkSession

from deckwright.jobs.cards import get_current_documents, load_cards, upsert_cards
from deckwright.plans import card_changes, documents, manifests
from deckwright.queries.inputs import read_recommendations, get_seeded_warehouse
from deckwright.sources.database import Database, Folders
from deckwright.sources.schemas import CARD_FIELDS
from deckwright.sources.warehouse import Destinations, Warehouse


def load_oracle_cards(
    spark: SparkSession,
    data_dir: Folders,
    *,
    warehouse: str | None = None,
    cloud: str | None = None,
) -> DataFrame:
    """Overwrite the table of commander-legal paper cards in both destinations, and return it.

    One row per card. The latest valid manifest selects the download; without one, nothing is
    written. Malformed and ineligible documents are dropped, and the last document per card is kept.
    """
    destinations = Destinations.at(spark, warehouse, cloud)
    load_cards(Database(spark, data_dir), destinations)
    return destinations.local.table("oracle_cards").read().select(*CARD_FIELDS)


def upsert_oracle_cards(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Upsert the current download into the card table, and return the action taken per card.

    One row per card in the source or target, with its `action` and any `changed_fields`. If the
    warehouse has no card table yet, it is seeded from the source table.
    """
    db = Database(spark, data_dir)
    return upsert_cards(db, get_seeded_warehouse(db, "oracle_cards", warehouse))


def card_removal_impact(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the cards that the next load will delete, with counts of dependent lists and decks.

    One row per stored card without an eligible document in the current download. Use it to announce
    a ban or block a corrupt download before the load runs.
    """
    db = Database(spark, data_dir)
    cards, decks, deck_cards = db.read_all("oracle_cards", "decks", "deck_cards")
    _, current_documents = get_current_documents(db)
    cards_to_delete = card_changes.find_cards_to_delete(cards, current_documents)
    return card_changes.add_dependent_counts(
        cards_to_delete, read_recommendations(db), decks, deck_cards
    )


def resolve_bulk_manifests(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each fetched manifest's card download URI, or the reason it has none.

    One row per manifest. Only the first item with a matching name is used, and `is_current` flags
    the manifest that a load would use.
    """
    return manifests.evaluate_manifests(
        Database(spark, data_dir).read("bulk_manifests")
    )


def rejected_card_documents(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Quarantine the documents that the load rejects, and return them without their bodies.

    One row per rejected document across all downloads, with the first validation rule it fails, or
    `superseded` if the same download has a later document for that card.
    """
    rejected = documents.rejected_documents(
        Database(spark, data_dir).read("card_documents")
    )
    quarantine = Warehouse.at(spark, warehouse).table("rejected_card_documents")
    return quarantine.replace(rejected).drop("body")


def card_download_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return record counts per download, to detect a corrupt download before it is loaded.

    One row per download: total, parseable and eligible documents, and the distinct cards and
    commanders among the eligible ones.
    """
    return documents.download_counts(Database(spark, data_dir).read("card_documents"))


def card_version_history(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each card's name, rules text and legality.

    A version is valid from its export time until the next export that changes any of the three. The
    current version has a null `valid_to`. Absence from a download does not close a version.
    """
    history = card_changes.build_version_history(
        Database(spark, data_dir).read("card_documents")
    )
    return Warehouse.at(spark, warehouse).table("card_history").replace(history)
