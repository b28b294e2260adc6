"""Staging and intermediate models that feed the marts and most queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.functions.numbers import inclusion_rate
from deckwright.operators.joins import skew_join
from deckwright.plans.cards import deduplicate_cards
from deckwright.sources.child_tables import child_table
from deckwright.sources.list_types import ListType

# Recommendation types that plans reference directly.
HIGH_SYNERGY = "high_synergy"
TOP_CARDS = "top_cards"
NEW_CARD = "new_card"

# The card columns that the staging models expose, after `oracle_id`.
_GAMEPLAY_ATTRIBUTES = (
    "mana_cost",
    "cmc",
    "type_line",
    "oracle_text",
    "power",
    "toughness",
)
_PRINTING_ATTRIBUTES = ("rarity", "set_code", "set_name")
_COMMANDER_ATTRIBUTES = (*_GAMEPLAY_ATTRIBUTES, *_PRINTING_ATTRIBUTES, "edhrec_rank")
_CARD_ATTRIBUTES = (
    "name",
    *_GAMEPLAY_ATTRIBUTES,
    *_PRINTING_ATTRIBUTES,
    "set_type",
    "released_at",
    "artist",
    "edhrec_rank",
    "reserved",
    "game_changer",
)

# Ascending sort columns that break score ties between entries for the same commander and card.
TIE_BREAKERS = ("priority", "list_idx", "parent_id")


def build_staged_cards(cards: DataFrame) -> DataFrame:
    """Return one row per card with the 17 columns used by downstream models."""
    return deduplicate_cards(
        cards.withColumnRenamed("set", "set_code"), *_CARD_ATTRIBUTES
    )


def build_staged_commanders(commanders: DataFrame, cards: DataFrame) -> DataFrame:
    """Left join card attributes to every commander row; they are null if the card is missing."""
    card_attributes = deduplicate_cards(
        cards.withColumnRenamed("set", "set_code"), *_COMMANDER_ATTRIBUTES
    )
    return skew_join(
        commanders.select("row_id", "oracle_id", "name"),
        card_attributes,
        "oracle_id",
        "left",
    )


def build_staged_lists(commander_lists: DataFrame, list_types: DataFrame) -> DataFrame:
    """Stage the entries of all known lists in one scan, tagged with list type and `priority`."""
    return _select_staged_columns(
        commander_lists.join(list_types, ["field", "header"]), "priority"
    )


def build_staged_list(commander_lists: DataFrame, list_type: ListType) -> DataFrame:
    """Stage the entries of one list type, using predicate pushdown."""
    entries = child_table(commander_lists, list_type.child_table)
    tag = F.lit(list_type.recommendation_type)
    return _select_staged_columns(entries.withColumn("recommendation_type", tag))


def build_recommendations(
    commanders: DataFrame, commander_lists: DataFrame, list_types: DataFrame
) -> DataFrame:
    """Build the intermediate model: list entries joined to their commander, with inclusion rates.

    Includes the `TIE_BREAKERS` columns so that downstream deduplication is deterministic.
    """
    parents = commanders.select(
        F.col("row_id").alias("parent_id"),
        F.col("oracle_id").alias("commander_oracle_id"),
        F.col("name").alias("commander_name"),
    )
    entries = build_staged_lists(commander_lists, list_types)
    return entries.join(parents, "parent_id").select(
        "commander_oracle_id",
        "commander_name",
        "card_name",
        "card_slug",
        "num_decks",
        "potential_decks",
        inclusion_rate(F.col("num_decks"), F.col("potential_decks")).alias(
            "inclusion_rate"
        ),
        "synergy_score",
        "cmc",
        "type_line",
        "recommendation_type",
        *TIE_BREAKERS,
    )


def _select_staged_columns(entries: DataFrame, *extra_cols: str) -> DataFrame:
    return entries.select(
        "parent_id",
        "recommendation_type",
        "list_idx",
        F.col("name").alias("card_name"),
        F.col("sanitized").alias("card_slug"),
        "num_decks",
        "potential_decks",
        F.col("synergy").alias("synergy_score"),
        "cmc",
        "type_line",
        *extra_cols,
    )
