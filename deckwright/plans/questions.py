"""Core recommendation queries: which commander to build, and which cards to add."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.cards import creature_types, fits_colors, mana_colors
from deckwright.functions.numbers import safe_divide
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import number_rows, top_k
from deckwright.plans.cards import deduplicate_cards, join_card_attributes
from deckwright.plans.marts import (
    get_best_entries,
    get_best_scores,
    drop_null_card_names,
)
from deckwright.plans.staging import NEW_CARD


def rank_commanders_by_color(
    commanders: DataFrame, cards: DataFrame, preferred_colors: str
) -> DataFrame:
    """Rank commanders with at least one color and none outside `preferred_colors` by popularity."""
    matches = (
        _get_commander_attributes(commanders, cards, "mana_cost")
        .withColumn("colors", mana_colors(F.col("mana_cost")))
        .filter(fits_colors(F.col("mana_cost"), preferred_colors))
        .select("oracle_id", "commander_name", "mana_cost", "colors", "edhrec_rank")
    )
    return number_rows(matches, [], _popularity_order())


def rank_commanders_by_creature_type(
    commanders: DataFrame, cards: DataFrame, limit: int
) -> DataFrame:
    """Return the most popular commanders per creature type, with the type's commander count."""
    commander_types = _get_commander_attributes(
        commanders, cards, "type_line"
    ).withColumn("creature_type", F.explode(creature_types(F.col("type_line"))))
    totals = commander_types.groupBy("creature_type").agg(
        F.count("*").alias("commanders_of_type")
    )
    return (
        top_k(commander_types, ["creature_type"], _popularity_order(), limit)
        .select(
            "creature_type",
            "place",
            "oracle_id",
            "commander_name",
            "type_line",
            "edhrec_rank",
        )
        .join(totals, "creature_type")
    )


def rank_commanders_by_mechanic(
    commanders: DataFrame, cards: DataFrame, phrase: str
) -> DataFrame:
    """Rank commanders whose type line or rules contain `phrase` (ignoring case) by popularity."""
    in_type, in_rules = (
        F.lower(column).contains(F.lower(F.lit(phrase)))
        for column in ("type_line", "oracle_text")
    )
    found_in = F.concat_ws(
        ",", F.when(in_type, "type_line"), F.when(in_rules, "oracle_text")
    )
    commander_attributes = _get_commander_attributes(
        commanders, cards, "type_line", "oracle_text"
    )
    matches = commander_attributes.filter(in_type | in_rules).withColumn(
        "found_in", found_in
    )
    return number_rows(matches, [], _popularity_order())


def build_card_advice(recommendations: DataFrame, cards: DataFrame) -> DataFrame:
    """Rank all cards for a few commanders by synergy, with an add, avoid or neutral verdict."""
    score = F.col("synergy_score")
    verdict = (
        F.when(score > 0, "add").when(score < 0, "avoid").when(score == 0, "neutral")
    )
    ranked = _rank_cards(recommendations, "recommendation_type").select(
        "commander_oracle_id",
        "card_name",
        "place",
        "synergy_score",
        verdict.alias("verdict"),
        "recommendation_type",
    )
    names = materialize_lookup(
        ranked.select(F.col("card_name").alias("name")).distinct()
    )
    referenced_cards = skew_join(cards, names, "name", "left_semi")
    return join_card_attributes(ranked, referenced_cards, "mana_cost", "oracle_text")


def get_best_additions(recommendations: DataFrame, limit: int) -> DataFrame:
    """Return each commander's top `limit` cards with positive synergy."""
    positive_synergy = get_best_entries(
        drop_null_card_names(recommendations).filter(F.col("synergy_score") > 0)
    )
    return top_k(
        positive_synergy, ["commander_oracle_id"], _synergy_order(), limit
    ).select(
        "commander_oracle_id",
        "place",
        "card_name",
        "synergy_score",
        "inclusion_rate",
        "recommendation_type",
    )


def rank_new_cards(recommendations: DataFrame, cards: DataFrame) -> DataFrame:
    """Rank each commander's new cards by synergy.

    This cannot use the card mart, where deduplication drops the new-card label whenever the card
    also appears in a higher-priority list.
    """
    new_cards = recommendations.filter(F.col("recommendation_type") == NEW_CARD)
    return join_card_attributes(
        _rank_cards(new_cards, "inclusion_rate"), cards, "released_at", "set_name"
    )


def get_top_commanders_per_card(
    recommendations: DataFrame, commanders: DataFrame, limit: int
) -> DataFrame:
    """Return each card's top commanders by synergy, with the total number that recommend it."""
    scores = get_best_scores(recommendations, "commander_oracle_id")
    totals = scores.groupBy("card_name").agg(
        F.count("synergy_score").alias("commanders_total")
    )
    top_commanders = top_k(
        scores, ["card_name"], [F.desc("synergy_score"), "commander_oracle_id"], limit
    )
    names = commanders.groupBy(F.col("oracle_id").alias("commander_oracle_id")).agg(
        F.min("name").alias("commander_name")
    )
    return skew_join(
        top_commanders.join(totals, "card_name"), names, "commander_oracle_id", "left"
    ).select(
        "card_name",
        "place",
        "commander_oracle_id",
        "commander_name",
        "synergy_score",
        "commanders_total",
    )


def compute_card_prevalence(
    recommendations: DataFrame, commanders: DataFrame
) -> DataFrame:
    """Measure how widely each card is recommended and played, to tell staples from niche cards."""
    has_rate = F.col("num_decks").isNotNull() & (F.col("potential_decks") > 0)
    total_decks, total_potential_decks = (
        F.sum(F.when(has_rate, F.col(name).cast("decimal(19,0)")))
        for name in ("num_decks", "potential_decks")
    )
    per_card = (
        get_best_entries(drop_null_card_names(recommendations))
        .groupBy("card_name")
        .agg(
            F.count("*").alias("commanders"),
            safe_divide(total_decks, total_potential_decks).alias("pooled_inclusion"),
            F.max("synergy_score").alias("max_synergy"),
            F.count_if(F.col("synergy_score") < 0).alias("avoided_by"),
        )
    )
    total_commanders = commanders.select(F.count_distinct("oracle_id")).scalar()
    return per_card.select(
        "card_name",
        "commanders",
        (F.col("commanders") / total_commanders).alias("commander_share"),
        "pooled_inclusion",
        "max_synergy",
        "avoided_by",
    )


def _get_commander_attributes(
    commanders: DataFrame, cards: DataFrame, *attribute_cols: str
) -> DataFrame:
    card_attributes = deduplicate_cards(cards, "name", *attribute_cols, "edhrec_rank")
    commander_ids = commanders.select("oracle_id").distinct()
    return card_attributes.join(commander_ids, "oracle_id").withColumnRenamed(
        "name", "commander_name"
    )


def _rank_cards(recommendations: DataFrame, extra_col: str) -> DataFrame:
    """Rank each commander's cards by synergy, returning `place`, the score and `extra_col`."""
    key_cols = ("commander_oracle_id", "card_name")
    best_entries = get_best_entries(drop_null_card_names(recommendations)).select(
        *key_cols, "synergy_score", extra_col
    )
    ranked = number_rows(best_entries, ["commander_oracle_id"], _synergy_order())
    return ranked.select(
        *key_cols, F.col("place").cast("int"), "synergy_score", extra_col
    )


def _popularity_order() -> list[Column]:
    return [F.asc_nulls_last("edhrec_rank"), F.asc("oracle_id")]


def _synergy_order() -> list[Column]:
    return [F.desc_nulls_last("synergy_score"), F.asc("card_name")]
