"""Player-facing queries over the provider's recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwright.operators.joins import materialize_lookup
from deckwright.plans import questions, staging
from deckwright.queries.inputs import DEFAULT_COMMANDER, read_recommendations
from deckwright.sources.database import Database, Folders


def commanders_by_color(
    spark: SparkSession, data_dir: Folders, *, preferred: str = "WUB"
) -> DataFrame:
    """Rank the commanders in the preferred colors by popularity.

    A commander matches if its mana cost has at least one color and none outside `preferred`.
    """
    commanders, cards = Database(spark, data_dir).read_all("commanders", "oracle_cards")
    return questions.rank_commanders_by_color(commanders, cards, preferred)


def commanders_by_creature_type(
    spark: SparkSession, data_dir: Folders, *, limit: int = 10
) -> DataFrame:
    """Return the most popular commanders for each creature type.

    Up to `limit` rows per type. Types are the words after the dash on a card's front face.
    """
    commanders, cards = Database(spark, data_dir).read_all("commanders", "oracle_cards")
    return questions.rank_commanders_by_creature_type(commanders, cards, limit)


def commanders_by_mechanic(
    spark: SparkSession, data_dir: Folders, *, phrase: str = "artifact"
) -> DataFrame:
    """Rank the commanders that match a mechanic by popularity.

    A commander matches if its type line or rules text contains `phrase`.
    """
    commanders, cards = Database(spark, data_dir).read_all("commanders", "oracle_cards")
    return questions.rank_commanders_by_mechanic(commanders, cards, phrase)


def cards_for_commander(
    spark: SparkSession, data_dir: Folders, *, commander: str = DEFAULT_COMMANDER
) -> DataFrame:
    """Return the cards to add or avoid in a deck led by `commander`.

    One row per recommended card, by descending synergy, labeled `add`, `avoid` or `neutral`.
    The commander name must match exactly.
    """
    tables = Database(spark, data_dir)
    matched_commanders = materialize_lookup(
        tables.read("commanders").filter(F.col("name") == commander)
    )
    recommendations = staging.build_recommendations(
        matched_commanders, *tables.read_all("commander_lists", "list_types")
    )
    return questions.build_card_advice(recommendations, tables.read("oracle_cards"))


def top_cards_per_commander(
    spark: SparkSession, data_dir: Folders, *, limit: int = 20
) -> DataFrame:
    """Return the top cards to add for each commander.

    Up to `limit` cards with positive synergy per commander, best first.
    """
    return questions.get_best_additions(
        read_recommendations(Database(spark, data_dir)), limit
    )


def new_cards_per_commander(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank the new cards recommended for each commander.

    One row per commander and card in its new cards list, best first, with release date and set.
    """
    tables = Database(spark, data_dir)
    return questions.rank_new_cards(
        read_recommendations(tables), tables.read("oracle_cards")
    )


def commanders_for_card(
    spark: SparkSession, data_dir: Folders, *, limit: int = 5
) -> DataFrame:
    """Return the top commanders for each card.

    Up to `limit` commanders per card by descending synergy, with the total number that list it.
    """
    tables = Database(spark, data_dir)
    return questions.get_top_commanders_per_card(
        read_recommendations(tables), tables.read("commanders"), limit
    )


def format_staples(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute how widely each card is recommended and played across all commanders.

    One row per card. Staples have a high `commander_share`; niche cards have a low share and a high
    `max_synergy`.
    """
    tables = Database(spark, data_dir)
    return questions.compute_card_prevalence(
        read_recommendations(tables), tables.read("commanders")
    )
