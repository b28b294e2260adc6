"""Shared transformations for submitted decks. Both headers and lines may contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.baskets import build_baskets, explode_baskets
from deckwright.operators.codes import Codes
from deckwright.operators.joins import repartition_by_keys
from deckwright.session import materialize


def deduplicate_deck_headers(decks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per deck with `columns`. Assumes duplicate headers are exact copies."""
    return decks.select("deck_id", *columns).distinct()


def get_card_lines(deck_cards: DataFrame) -> DataFrame:
    """Return `deck_id` and `card_name` for lines with a non-null card, keeping duplicates."""
    return deck_cards.select("deck_id", "card_name").filter(
        F.col("card_name").isNotNull()
    )


def get_commander_lines(deck_cards: DataFrame, *extra_columns: str) -> DataFrame:
    """Return lines with a non-null commander and card, keeping duplicates."""
    is_complete = F.col("commander_name").isNotNull() & F.col("card_name").isNotNull()
    return deck_cards.filter(is_complete).select(
        "deck_id", "commander_name", "card_name", *extra_columns
    )


def build_deck_baskets(
    deck_cards: DataFrame, headers: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Build the basket table of cards for all decks with at least one line, ignoring quantities.

    If given, `headers` is joined on `deck_id` without reshuffling the cards.
    """
    return build_baskets(
        deck_cards.select("deck_id", "card_name"), "card_name", facts=headers, how=how
    )


def get_commander_decks(deck_cards: DataFrame) -> DataFrame:
    """Materialize the deck-commander pairs in `get_commander_lines`, each with its line `count`."""
    return materialize(
        get_commander_lines(deck_cards).groupBy("deck_id", "commander_name").count()
    )


def build_commander_baskets(
    deck_cards: DataFrame, commander_decks: DataFrame | None = None
) -> DataFrame:
    """Build the basket table of cards, grouped by deck and the commander on each line.

    Pass an existing `get_commander_decks` result as `commander_decks` to avoid an extra scan.
    """
    line_counts = (
        deck_cards.groupBy("deck_id").count()
        if commander_decks is None
        else commander_decks
    )
    return build_baskets(
        get_commander_lines(deck_cards), "card_name", counts=line_counts
    )


def count_decks(lines: DataFrame, output_col: str, *keys: str) -> DataFrame:
    """Count the distinct decks in `lines` per `keys`, as `output_col`."""
    return lines.groupBy(*keys).agg(F.count_distinct("deck_id").alias(output_col))


def count_decks_per_card(baskets: DataFrame, output_col: str, *keys: str) -> DataFrame:
    """Count the decks in `baskets` that contain each card per `keys`, as `output_col`."""
    exploded = explode_baskets(repartition_by_keys(baskets, *keys), "card_name")
    return exploded.groupBy(*keys, "card_name").agg(F.count("*").alias(output_col))


def build_card_codes(deck_cards: DataFrame) -> Codes:
    """Build a dictionary encoding of the card names in `get_commander_lines` to reduce shuffle size."""
    return Codes.of(get_commander_lines(deck_cards), "card_name")


def count_decks_per_commander_card(
    deck_cards: DataFrame, commander_decks: DataFrame, output_col: str
) -> DataFrame:
    """Count decks per commander and card as `output_col`, shuffling the lines only once.

    `commander_decks` is the `get_commander_decks` result for `deck_cards` or any superset of it.
    For best performance, encode `deck_cards` with the codes from `build_card_codes` first.
    """
    baskets = build_baskets(
        get_commander_lines(deck_cards),
        "card_name",
        counts=commander_decks,
        by="commander_name",
    )
    exploded = explode_baskets(baskets, "card_name")
    return exploded.groupBy("commander_name", "card_name").agg(
        F.count("*").alias(output_col)
    )
