"""Recompute the provider's synergy scores and recommendation lists from submitted decks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.cards import type_list
from deckwright.functions.numbers import exact_product
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import top_k
from deckwright.plans.cards import deduplicate_cards_by_name
from deckwright.plans.decks import (
    build_card_codes,
    get_card_lines,
    count_decks,
    count_decks_per_card,
    count_decks_per_commander_card,
    build_deck_baskets,
    deduplicate_deck_headers,
    get_commander_decks,
    get_commander_lines,
)
from deckwright.plans.staging import HIGH_SYNERGY, NEW_CARD, TOP_CARDS
from deckwright.session import materialize

# A card is new if it was released within this many days of the latest release in the card table.
NEW_CARD_WINDOW_DAYS = 180


def compute_card_synergy(deck_cards: DataFrame) -> DataFrame:
    """Compute synergy per commander and card: its inclusion rate minus the rate across all decks."""
    return _compute_deck_counts(deck_cards).select(
        "commander_name",
        "card_name",
        "num_decks",
        "potential_decks",
        _inclusion_rate().alias("inclusion_rate"),
        _overall_inclusion_rate().alias("overall_rate"),
        (_inclusion_rate() - _overall_inclusion_rate()).alias("synergy_score"),
    )


def generate_recommendation_lists(
    deck_cards: DataFrame, cards: DataFrame, limit: int
) -> DataFrame:
    """Build each commander's 12 lists, assigning every card to its eligible lists in one pass."""
    age_days = F.datediff(cards.select(F.max("released_at")).scalar(), "released_at")
    classified = cards.withColumns(
        {
            "type_list": type_list(F.col("type_line"), F.col("oracle_text")),
            "new_list": F.when(age_days <= NEW_CARD_WINDOW_DAYS, NEW_CARD),
        }
    )
    list_types = F.array(F.lit(HIGH_SYNERGY), F.lit(TOP_CARDS), "type_list", "new_list")
    # Scale synergy by a per-commander constant to get integers, so equal scores tie exactly.
    observed = exact_product(F.col("num_decks"), F.col("all_decks"))
    expected = exact_product(F.col("card_decks"), F.col("potential_decks"))
    recommendation_type = F.col("recommendation_type")
    sort_key = F.when(
        recommendation_type == HIGH_SYNERGY, observed - expected
    ).otherwise(F.col("num_decks"))
    candidates = (
        _compute_deck_counts(
            deck_cards, deduplicate_cards_by_name(classified, "type_list", "new_list")
        )
        .withColumn("recommendation_type", F.explode(list_types))
        .filter(recommendation_type.isNotNull())
    )
    list_keys = ["commander_name", "recommendation_type"]
    return top_k(candidates, list_keys, [sort_key.desc(), "card_name"], limit).select(
        *list_keys,
        "place",
        "card_name",
        "num_decks",
        "potential_decks",
        (_inclusion_rate() - _overall_inclusion_rate()).alias("synergy_score"),
    )


def generate_theme_lists(
    decks: DataFrame, deck_cards: DataFrame, min_decks: int, limit: int
) -> DataFrame:
    """Return the top `limit` cards by theme synergy for each commander and theme.

    `theme_synergy` is a card's inclusion rate in the theme minus its rate in all the commander's
    tagged decks. Only positive scores are returned, and only for themes with at least `min_decks` decks.
    """
    theme_keys = ["commander_name", "theme"]
    headers = deduplicate_deck_headers(decks, *theme_keys).dropna()
    tagged_baskets = materialize(
        build_deck_baskets(get_card_lines(deck_cards), headers)
    )
    theme_sizes = count_decks(tagged_baskets, "theme_decks", *theme_keys)
    commander_totals = theme_sizes.groupBy("commander_name").agg(
        F.sum("theme_decks").alias("tagged_decks")
    )
    theme_sizes = skew_join(
        theme_sizes.filter(F.col("theme_decks") >= min_decks),
        commander_totals,
        "commander_name",
    )

    counts = materialize(count_decks_per_card(tagged_baskets, "num_decks", *theme_keys))
    card_keys = ["commander_name", "card_name"]
    card_totals = counts.groupBy(*card_keys).agg(F.sum("num_decks").alias("card_decks"))
    observed = exact_product(F.col("num_decks"), F.col("tagged_decks"))
    expected = exact_product(F.col("card_decks"), F.col("theme_decks"))
    candidates = skew_join(
        skew_join(counts, theme_sizes, theme_keys), card_totals, card_keys
    ).filter(observed > expected)
    theme_rate = F.col("num_decks") / F.col("theme_decks")
    synergy = theme_rate - F.col("card_decks") / F.col("tagged_decks")
    return top_k(
        candidates, theme_keys, [(observed - expected).desc(), "card_name"], limit
    ).select(
        *theme_keys,
        "place",
        "card_name",
        "num_decks",
        "theme_decks",
        synergy.alias("theme_synergy"),
    )


def _compute_deck_counts(
    deck_cards: DataFrame, card_attributes: DataFrame | None = None
) -> DataFrame:
    """Count distinct decks per commander-card pair, per commander, per card and overall.

    Deck lines are shuffled only once, for the pair counts. Per-card counts are summed across
    commanders, then corrected for double counting of the rare decks with multiple commanders.
    Cards are aggregated by code; their names and any `card_attributes` (keyed by `card_name`) are
    added in the same join as the per-card counts.
    """
    decks = get_commander_decks(deck_cards)
    deck_flags = decks.groupBy("deck_id").agg((F.count("*") > 1).alias("several"))
    total_decks, has_multi_commander_decks = deck_flags.select(
        F.count("*"), F.bool_or("several")
    ).first()

    codes = build_card_codes(deck_cards)
    lines = codes.encode(get_commander_lines(deck_cards))
    counts = materialize(count_decks_per_commander_card(lines, decks, "num_decks"))
    partial_counts = counts.select("card_name", "num_decks")
    if has_multi_commander_decks:
        multi_commander_decks = materialize_lookup(deck_flags.filter("several"))
        multi_commander_lines = skew_join(
            lines, multi_commander_decks, "deck_id", "left_semi"
        ).distinct()
        corrections = multi_commander_lines.groupBy("card_name", "deck_id").agg(
            1 - F.count("*")
        )
        partial_counts = partial_counts.union(corrections.drop("deck_id"))

    card_decks = partial_counts.groupBy("card_name").agg(
        F.sum("num_decks").alias("card_decks")
    )
    card_decks = codes.decode(card_decks.withColumn("code", F.col("card_name")))
    potential_decks = decks.groupBy("commander_name").agg(
        F.count("*").alias("potential_decks")
    )
    if card_attributes is not None:
        card_decks = card_decks.join(card_attributes, "card_name", "left")
    counts = skew_join(
        counts.withColumnRenamed("card_name", "code"), card_decks, "code", "left"
    )
    counts = skew_join(
        counts, materialize_lookup(potential_decks), "commander_name", "left"
    )
    return counts.drop("code").withColumn("all_decks", F.lit(total_decks))


def _inclusion_rate() -> Column:
    return F.col("num_decks") / F.col("potential_decks")


def _overall_inclusion_rate() -> Column:
    return F.col("card_decks") / F.col("all_decks")
