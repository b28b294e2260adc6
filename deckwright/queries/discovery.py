"""Entry points for discovering related commanders and cards."""

from pyspark.sql import DataFrame, SparkSession

from deckwright.plans import discovery
from deckwright.queries.inputs import DEFAULT_COMMANDER, read_recommendations
from deckwright.sources.database import Database, Folders


def similar_commanders(
    spark: SparkSession, data_dir: Folders, *, limit: int = 5
) -> DataFrame:
    """Return the most similar commanders for each commander.

    Up to `limit` matches per commander, ranked by the share of high-synergy cards in common.
    """
    return discovery.find_similar_commanders(
        read_recommendations(Database(spark, data_dir)), limit
    )


def next_commander_for_owner(
    spark: SparkSession, data_dir: Folders, *, limit: int = 3
) -> DataFrame:
    """Recommend commanders to each owner based on the high-synergy cards they already play.

    Up to `limit` commanders that the owner has not built, ranked by the number of matching cards.
    """
    db = Database(spark, data_dir)
    decks, deck_cards = db.read_all("decks", "deck_cards")
    return discovery.recommend_commanders_for_owners(
        decks, deck_cards, read_recommendations(db), limit
    )


def commander_families(
    spark: SparkSession, data_dir: Folders, *, min_shared: int = 4
) -> DataFrame:
    """Group commanders into families: connected components linked by shared high-synergy cards.

    One row per commander. Two commanders are linked if they share at least `min_shared` cards, and
    each family is identified by its smallest id.
    """
    db = Database(spark, data_dir)
    return discovery.find_commander_families(
        read_recommendations(db), db.read("commanders"), min_shared
    )


def card_discovery_walk(
    spark: SparkSession,
    data_dir: Folders,
    *,
    start: str = DEFAULT_COMMANDER,
    steps: int = 20,
    restart: float = 0.15,
) -> DataFrame:
    """Score cards by a random walk with restart over the commander-card graph, from `start`.

    One row per card reached, scored by the probability that the walk ends on it. `is_new` flags
    cards that have no positive synergy with the `start` commander.
    """
    recommendations = read_recommendations(Database(spark, data_dir))
    return discovery.score_cards_by_random_walk(recommendations, start, steps, restart)
