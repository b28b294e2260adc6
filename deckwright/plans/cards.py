"""Shared views of the card table: deduplicated by ID or name, or filtered to commanders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.errors import MissingColumnError
from deckwright.operators.joins import skew_join
from deckwright.operators.ranking import keep_first
from deckwright.operators.reshape import iter_leaf_columns

COMMANDER_FLAG_PATH = ("card_details", "commander")


def deduplicate_cards(cards: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per card with its ID and `attributes`, or all columns if none are given.

    Assumes that rows for the same card are exact duplicates.
    """
    return (cards.select("oracle_id", *attributes) if attributes else cards).distinct()


def deduplicate_cards_by_name(cards: DataFrame, *attributes: str) -> DataFrame:
    """Return `attributes` per `card_name`, using the lowest `oracle_id` if cards share a name."""
    named = cards.withColumnRenamed("name", "card_name").filter(
        F.col("card_name").isNotNull()
    )
    return keep_first(named, ["card_name"], ["oracle_id"]).select(
        "card_name", *attributes
    )


def join_card_attributes(
    df: DataFrame, cards: DataFrame, *attributes: str
) -> DataFrame:
    """Left join `attributes` on `card_name`, preserving row count. Unmatched names get nulls."""
    return skew_join(
        df, deduplicate_cards_by_name(cards, *attributes), "card_name", "left"
    )


def filter_commander_cards(cards: DataFrame, *attributes: str) -> DataFrame:
    """Return deduplicated commander cards with `attributes`, or all columns if none are given.

    Raises `MissingColumnError` if the commander flag is missing, since the table would otherwise
    appear to have no commanders.
    """
    flag_col = ".".join(COMMANDER_FLAG_PATH)
    if all(
        path != COMMANDER_FLAG_PATH for path, _, _ in iter_leaf_columns(cards.schema)
    ):
        raise MissingColumnError(
            f"The card table has no commander flag ({flag_col}); load the cards again to get it"
        )
    return deduplicate_cards(cards.filter(F.col(flag_col)), *attributes)
