"""Approximate reports from sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deckwright.plans import estimates
from deckwright.queries.inputs import read_recommendations
from deckwright.sources.database import Database, Folders


def approx_card_reach(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the number of distinct owners and commanders that play each card.

    One row per card in a deck that has a header. The error is about 1%; small counts are exact.
    """
    return estimates.estimate_card_reach(
        *Database(spark, data_dir).read_all("decks", "deck_cards")
    )


def approx_synergy_quantiles(
    spark: SparkSession,
    data_dir: Folders,
    *,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate synergy percentiles per list type and overall.

    One row per list type and percentile, with a rank error of at most 0.1%.
    """
    recommendations = read_recommendations(Database(spark, data_dir))
    return estimates.estimate_synergy_percentiles(recommendations, percentiles)


def approx_most_played_cards(
    spark: SparkSession, data_dir: Folders, *, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent cards across all deck lines, with approximate counts.

    Includes every card on at least `min_share` of the lines, and none below half that threshold.
    """
    return estimates.estimate_most_played_cards(
        Database(spark, data_dir).read("deck_cards"), min_share
    )


def sampled_inclusion_rates(
    spark: SparkSession, data_dir: Folders, *, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Estimate inclusion rates from a uniform sample of each commander's decks.

    One row per commander and card in a sampled deck. Rates are exact for commanders with at most
    `sample_size` decks. Sampling is deterministic for a given `seed`.
    """
    deck_cards = Database(spark, data_dir).read("deck_cards")
    return estimates.estimate_inclusion_rates(deck_cards, sample_size, seed)
