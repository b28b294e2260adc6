"""The card and commander marts, and helpers for deduplicating recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.functions.numbers import coalesce_zero, rounded_mean
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import ROWS_PER_TASK, keep_first
from deckwright.plans.cards import (
    deduplicate_cards_by_name,
    deduplicate_cards,
    join_card_attributes,
)
from deckwright.plans.staging import HIGH_SYNERGY, TIE_BREAKERS

_COMMANDER_ATTRIBUTES = (
    "mana_cost",
    "cmc",
    "type_line",
    "oracle_text",
    "rarity",
    "edhrec_rank",
    "set_name",
)


def drop_null_card_names(recommendations: DataFrame) -> DataFrame:
    """Drop recommendations with a null `card_name`."""
    return recommendations.filter(F.col("card_name").isNotNull())


def get_best_entries(recommendations: DataFrame) -> DataFrame:
    """Deduplicate across lists, keeping the highest-synergy entry per commander and card."""
    order = [F.desc_nulls_last("synergy_score"), *TIE_BREAKERS]
    return keep_first(recommendations, ["commander_oracle_id", "card_name"], order)


def get_best_scores(recommendations: DataFrame, commander: str) -> DataFrame:
    """Return the highest non-null `synergy_score` per `commander` column and card."""
    scored = recommendations.dropna(subset=["card_name", "synergy_score"])
    return scored.groupBy(commander, "card_name").agg(
        F.max("synergy_score").alias("synergy_score")
    )


def key_cards(recommendations: DataFrame, commander: str) -> DataFrame:
    """Return the distinct high-synergy cards for each value of the `commander` column."""
    high_synergy = drop_null_card_names(recommendations).filter(
        F.col("recommendation_type") == HIGH_SYNERGY
    )
    return high_synergy.select(commander, "card_name").distinct()


def build_card_mart(recommendations: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the best entry per commander and card, with mana cost, rules text and rarity.

    Entries are deduplicated before the large text columns are joined, and cards are deduplicated
    so a shared name cannot cause join fan-out. Rows are sorted by commander, then by descending
    synergy, so single-commander queries can skip the rest of the stored table.
    """
    attribute_cols = ("mana_cost", "oracle_text", "rarity")
    mart = _get_best_entries_with_attributes(
        recommendations, cards, *attribute_cols
    ).select(
        "commander_oracle_id",
        "commander_name",
        "card_name",
        "card_slug",
        *attribute_cols,
        "cmc",
        "type_line",
        "inclusion_rate",
        "synergy_score",
        "recommendation_type",
        "num_decks",
        "potential_decks",
    )
    return mart.orderBy(
        "commander_oracle_id", F.desc_nulls_last("synergy_score"), "card_name"
    )


def build_commander_mart(
    recommendations: DataFrame, commanders: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return all commanders with card attributes and recommendation stats, most popular first."""
    distinct_commanders = commanders.select(
        "oracle_id", F.col("name").alias("commander_name")
    ).distinct()
    summarized = skew_join(
        distinct_commanders,
        _summarize_recommendations(recommendations),
        "oracle_id",
        "left",
    )
    card_attributes = deduplicate_cards(cards, *_COMMANDER_ATTRIBUTES)
    mart = skew_join(summarized, card_attributes, "oracle_id", "left").select(
        "oracle_id",
        "commander_name",
        *_COMMANDER_ATTRIBUTES,
        coalesce_zero("num_recommended_cards"),
        coalesce_zero("num_high_synergy_cards"),
        "avg_synergy_score",
    )
    return mart.orderBy(F.asc_nulls_last("edhrec_rank"), "oracle_id", "commander_name")


def _get_best_entries_with_attributes(
    recommendations: DataFrame, cards: DataFrame, *facts: str
) -> DataFrame:
    """Apply `get_best_entries` and join the card columns in `facts`, sharing one shuffle by card.

    Hot keys (cards with too many entries for one task) are instead deduplicated first, partitioned
    by commander as well as card, and joined afterwards.
    """

    def deduplicate_and_join(entries: DataFrame) -> DataFrame:
        best_entries = get_best_entries(entries.repartition("card_name"))
        return best_entries.join(
            deduplicate_cards_by_name(cards, *facts), "card_name", "left"
        )

    keyed = recommendations.withColumn("_card", F.hash("card_name"))
    counts = keyed.groupBy("_card").count()
    hot_keys = materialize_lookup(
        counts.filter(F.col("count") > ROWS_PER_TASK).drop("count")
    )
    if hot_keys.isEmpty():
        return deduplicate_and_join(recommendations)
    non_skewed, skewed = (
        skew_join(keyed, hot_keys, "_card", how).drop("_card")
        for how in ("left_anti", "left_semi")
    )
    return deduplicate_and_join(non_skewed).unionByName(
        join_card_attributes(get_best_entries(skewed), cards, *facts)
    )


def _summarize_recommendations(recommendations: DataFrame) -> DataFrame:
    """Compute distinct card counts and mean synergy per commander.

    The mean is over all entries, so a card in three lists counts three times. Pre-aggregating by
    card spreads a skewed commander across tasks, and avoids the 3x row expansion that Spark
    performs for two distinct counts alongside a mean.
    """
    per_card = recommendations.groupBy("commander_oracle_id", "card_name").agg(
        F.bool_or(F.col("recommendation_type") == HIGH_SYNERGY).alias("is_key_card"),
        F.sum("synergy_score").alias("synergy"),
        F.count("synergy_score").alias("scores"),
    )
    return per_card.groupBy(F.col("commander_oracle_id").alias("oracle_id")).agg(
        F.count("card_name").alias("num_recommended_cards"),
        F.count(F.when(F.col("is_key_card"), F.col("card_name"))).alias(
            "num_high_synergy_cards"
        ),
        rounded_mean(F.sum("synergy"), F.sum("scores")).alias("avg_synergy_score"),
    )
