"""Queries over the stored marts, and a preview of their next refresh.

If `warehouse` already contains the required tables, these queries only read from it. Missing tables
are first built from `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwright.jobs.models import build_marts
from deckwright.jobs.refresh import refresh
from deckwright.plans import mart_answers
from deckwright.queries.inputs import DEFAULT_COMMANDER
from deckwright.sources.database import Database, Folders
from deckwright.sources.warehouse import Destinations, Warehouse

_MARTS = ("commander_recommendations", "card_recommendations")


def search_marts(
    spark: SparkSession,
    data_dir: Folders,
    *,
    preferred: str = "WUB",
    type_phrase: str = "Mothkin",
    warehouse: str | None = None,
) -> DataFrame:
    """Search commanders by color and type, and return each with its summary and top card.

    A commander must have at least one color and none outside `preferred`. Either filter is skipped
    if empty. Results are ranked by popularity, with the most popular commander at rank 1.
    """
    marts = _read_published_marts(
        Database(spark, data_dir), Warehouse.at(spark, warehouse)
    )
    return mart_answers.search_commanders(*marts, preferred, type_phrase)


def stored_cards_for_commander(
    spark: SparkSession,
    data_dir: Folders,
    *,
    commander: str = DEFAULT_COMMANDER,
    warehouse: str | None = None,
) -> DataFrame:
    """Return one commander's rows from the card mart, best first, without a full table scan.

    If multiple commanders share the name, the one with the lowest `oracle_id` is used.
    """
    commanders, cards = _read_published_marts(
        Database(spark, data_dir), Warehouse.at(spark, warehouse)
    )
    matched_commanders = commanders.filter(F.col("commander_name") == commander)
    return mart_answers.get_commander_cards(
        cards, matched_commanders.select(F.min("oracle_id")).first()[0]
    )


def starter_decks_from_marts(
    spark: SparkSession,
    data_dir: Folders,
    *,
    commander: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Build a starter deck from the refreshed tables for each commander, or only for `commander`.

    The commander's statistics determine the creature and land counts; other cards fill the rest of
    the 99 slots. Each category uses the cards most often included in that commander's decks.
    """
    destinations = Destinations.at(spark, warehouse)
    tables = [
        destinations.local.table(name)
        for name in ("commanders", "card_recommendations")
    ]
    if not all(table.exists() for table in tables):
        refresh(Database(spark, data_dir), destinations, "local")
    commanders, cards = (table.read() for table in tables)
    if commander is not None:
        commanders = commanders.filter(F.col("name") == commander)
        cards = cards.filter(F.col("commander_name") == commander)
    return mart_answers.build_starter_decks(commanders, cards)


def mart_changes(
    spark: SparkSession, data_dir: Folders, *, warehouse: str | None = None
) -> DataFrame:
    """Return the mart rows that a refresh from the raw tables would add, remove or rescore.

    The new marts are built in the session's shared folder, leaving the published marts unchanged.
    """
    tables = Database(spark, data_dir)
    preview = Destinations.at(spark)
    current_marts = _read_published_marts(tables, Warehouse.at(spark, warehouse))
    refresh(tables, preview, "local")
    return mart_answers.diff_marts(
        current_marts, _read_published_marts(tables, preview.local)
    )


def _read_published_marts(
    tables: Database, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    if not all(warehouse.table(name).exists() for name in _MARTS):
        build_marts(tables, tables, tables.read("list_types"), warehouse)
    return tuple(warehouse.table(name).read() for name in _MARTS)
