"""Queries served from the stored marts, and a diff between two mart snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.functions.cards import fits_colors, front_face, is_land
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import keep_first, number_rows, top_k
from deckwright.operators.reshape import union_by_name

# Number of cards in a deck, excluding the commander.
DECK_SLOTS = 99

_MEASURES = ("score", "rate", "cards", "high_synergy")


def search_commanders(
    commander_mart: DataFrame,
    card_mart: DataFrame,
    preferred_colors: str = "",
    type_phrase: str = "",
) -> DataFrame:
    """Return commanders matching `preferred_colors` and `type_phrase`, each with its best card.

    Empty filters are ignored. `type_phrase` is a case-sensitive substring of the type line.
    """
    matches = commander_mart
    if preferred_colors:
        matches = matches.filter(fits_colors(F.col("mana_cost"), preferred_colors))
    if type_phrase:
        matches = matches.filter(F.col("type_line").contains(type_phrase))
    ranked = number_rows(
        matches.drop("oracle_text"),
        [],
        [F.asc_nulls_last("edhrec_rank"), "oracle_id", "commander_name"],
    )
    positive_synergy = (
        card_mart.filter(F.col("card_name").isNotNull() & (F.col("synergy_score") > 0))
        .select("commander_oracle_id", "card_name", "synergy_score")
        .toDF("oracle_id", "best_card", "best_synergy_score")
    )
    candidates = skew_join(
        positive_synergy,
        materialize_lookup(ranked.select("oracle_id")),
        "oracle_id",
        "left_semi",
    )
    best_cards = keep_first(
        candidates, ["oracle_id"], [F.desc("best_synergy_score"), "best_card"]
    )
    return skew_join(ranked, best_cards, "oracle_id", "left").select(
        "oracle_id",
        "commander_name",
        "place",
        "mana_cost",
        "type_line",
        "edhrec_rank",
        "num_recommended_cards",
        "num_high_synergy_cards",
        "avg_synergy_score",
        "best_card",
        "best_synergy_score",
    )


def get_commander_cards(card_mart: DataFrame, oracle_id: str | None) -> DataFrame:
    """Return one commander's cards ranked by synergy in `place`, excluding null card names.

    The predicate is pushed down and the mart is sorted by commander, so the scan skips most data.
    """
    commander_cards = card_mart.filter(
        F.col("commander_oracle_id") == oracle_id
    ).dropna(subset="card_name")
    return number_rows(
        commander_cards, [], [F.desc_nulls_last("synergy_score"), "card_name"]
    )


def build_starter_decks(commanders: DataFrame, card_mart: DataFrame) -> DataFrame:
    """Fill each commander's land, creature and other slots with its most played cards.

    `commanders` is the stored table with flattened statistics. Commanders with missing or invalid
    type counts produce no rows, and slots stay empty when the mart has too few cards.
    """
    num_creatures = F.col("commander_data__type_counts__creature")
    num_lands = F.col("commander_data__type_counts__land")
    num_others = F.try_subtract(F.lit(DECK_SLOTS), F.try_add(num_creatures, num_lands))
    group_counts = F.arrays_zip(
        F.lit(["creature", "land", "other"]),
        F.array(num_creatures, num_lands, num_others),
    )
    slots = commanders.filter(
        (num_creatures >= 0) & (num_lands >= 0) & (num_others >= 0)
    ).select(
        F.col("oracle_id").alias("commander_oracle_id"),
        F.inline(group_counts).alias("card_group", "slots"),
    )

    type_line = F.col("type_line")
    group_keys = ["commander_oracle_id", "card_group"]
    card_group = (
        F.when(is_land(type_line), "land")
        .when(front_face(type_line).contains("Creature"), "creature")
        .otherwise("other")
    )
    candidates = card_mart.filter(
        type_line.isNotNull() & (F.col("card_name") != F.col("commander_name"))
    ).withColumn("card_group", card_group)
    inclusion_order = [F.desc_nulls_last("inclusion_rate"), "card_name"]
    detail_cols = (
        "commander_name",
        "slots",
        "card_name",
        "inclusion_rate",
        "synergy_score",
    )
    return (
        top_k(candidates, group_keys, inclusion_order, DECK_SLOTS)
        .join(slots, group_keys)
        .filter(F.col("place") <= F.col("slots"))
        .select(*group_keys, "place", *detail_cols)
    )


def diff_marts(
    old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Return rows `added`, `dropped` or `rescored` between two (commander, card) mart pairs."""
    before, after = F.col("old"), F.col("new")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "dropped")
        .when(before != after, "rescored")
    )
    measures = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in _MEASURES
        for side in ("old", "new")
    )
    return (
        _select_keys_and_measures(*old, "old")
        .join(_select_keys_and_measures(*new, "new"), "key", "full")
        .filter(change.isNotNull())
        .select("key.*", change.alias("change"), *measures)
    )


def _select_keys_and_measures(
    commander_mart: DataFrame, card_mart: DataFrame, side: str
) -> DataFrame:
    """Union both marts into `key` and measure structs, which makes comparisons null-safe."""
    cards = card_mart.select(
        F.lit("card_recommendations").alias("mart"),
        "commander_oracle_id",
        F.col("card_name").alias("name"),
        F.col("synergy_score").alias("score"),
        F.col("inclusion_rate").alias("rate"),
    )
    commanders = commander_mart.select(
        F.lit("commander_recommendations").alias("mart"),
        F.col("oracle_id").alias("commander_oracle_id"),
        F.col("commander_name").alias("name"),
        F.col("avg_synergy_score").alias("score"),
        F.col("num_recommended_cards").alias("cards"),
        F.col("num_high_synergy_cards").alias("high_synergy"),
    )
    key = F.struct("mart", "commander_oracle_id", "name")
    return union_by_name([cards, commanders]).select(
        key.alias("key"), F.struct(*_MEASURES).alias(side)
    )
