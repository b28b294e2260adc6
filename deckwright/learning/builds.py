"""Cluster each commander's decks into two builds and suggest cards to complete a deck."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.learning.suggestions import (
    EvaluatedSuggestions,
    suggestion_sort_keys,
    fill_and_evaluate,
)
from deckwright.operators.baskets import top_k_missing, extract_item, explode_baskets
from deckwright.operators.joins import (
    repartition_by_keys,
    materialize_lookup,
    skew_join,
)
from deckwright.operators.two_means import two_means
from deckwright.plans.decks import (
    build_deck_baskets,
    build_commander_baskets,
    get_commander_lines,
)
from deckwright.session import materialize

# Commanders with fewer decks than this are not split into builds.
MIN_DECKS_TO_CLUSTER = 20

# Prior weight, in decks, for smoothing a build's inclusion rates toward its commander's rates.
PRIOR_DECKS = 10


def cluster_commander_builds(
    deck_cards: DataFrame, min_decks: int = MIN_DECKS_TO_CLUSTER
) -> DataFrame:
    """Return each deck's build (0 or 1) and its squared distance to that build's centroid."""
    hashed = get_commander_lines(deck_cards).withColumn(
        "card_name", F.xxhash64("card_name")
    )
    return _cluster_baskets(materialize(build_commander_baskets(hashed)), min_decks)


def complete_decks(
    deck_cards: DataFrame, min_cards: int, limit: int
) -> EvaluatedSuggestions:
    """Suggest each deck's most likely missing cards, holding out one card per deck for evaluation.

    Builds capture card co-occurrence: each deck is assigned to a build from its remaining cards,
    and candidates are scored by their smoothed inclusion rate in that build.
    """
    decks = _hold_out_one_card(deck_cards, min_cards)
    hashed = decks.withColumn(
        "items", F.transform("items", lambda card: F.xxhash64(card))
    )
    builds = _cluster_baskets(hashed.drop("hidden"), MIN_DECKS_TO_CLUSTER).select(
        "deck_id", "build"
    )
    decks = skew_join(decks, materialize_lookup(builds), "deck_id", "left")
    decks = materialize(decks.fillna(0, ["build"]))

    inclusion_counts = materialize(_count_decks_by_build(decks.drop("hidden")))
    rates = _inclusion_rates_by_build(decks, inclusion_counts)
    suggestions = top_k_missing(
        decks, rates, "card_name", suggestion_sort_keys("card_name"), limit
    )
    popularity = inclusion_counts.groupBy("card_name").agg(
        F.sum("all_holding").alias("holders")
    )
    baskets = decks.drop("commander_name", "build")
    return fill_and_evaluate(
        suggestions, baskets, popularity, "deck_id", "card_name", limit
    )


def _cluster_baskets(baskets: DataFrame, min_decks: int) -> DataFrame:
    """Cluster baskets of hashed cards. Clustering only needs card identity, so hashes suffice."""
    item_sets = baskets.withColumnsRenamed(
        {"commander_name": "group", "deck_id": "set_id"}
    )
    clusters = two_means(item_sets, min_decks)
    return clusters.toDF("commander_name", "deck_id", "build", "build_size", "distance")


def _hold_out_one_card(deck_cards: DataFrame, min_cards: int) -> DataFrame:
    """Return each eligible deck's basket and commander, with one card held out as `hidden`.

    Decks need at least `min_cards` cards. The held-out card is at index `deck_id` modulo deck
    size, in name order. Decks without a commander are grouped under an empty commander name.
    """
    deck_commanders = (
        deck_cards.select("deck_id", "commander_name")
        .distinct()
        .groupBy("deck_id")
        .agg(F.coalesce(F.min("commander_name"), F.lit("")).alias("commander_name"))
    )
    decks = materialize(
        build_deck_baskets(deck_cards, deck_commanders).filter(
            F.col("size") >= min_cards
        )
    )
    return extract_item(decks, F.pmod("deck_id", "size"), "hidden")


def _count_decks_by_build(decks: DataFrame) -> DataFrame:
    """Count the decks containing each card per commander, both overall and in build 1."""
    return (
        explode_baskets(repartition_by_keys(decks, "commander_name"), "card_name")
        .groupBy("commander_name", "card_name")
        .agg(F.count("*").alias("all_holding"), F.sum("build").alias("second_holding"))
    )


def _inclusion_rates_by_build(
    decks: DataFrame, inclusion_counts: DataFrame
) -> DataFrame:
    """Compute smoothed per-build inclusion rates for every card in the commander's decks."""
    deck_counts = (
        decks.select("deck_id", "commander_name", "build")
        .distinct()
        .groupBy("commander_name")
        .agg(F.count("*").alias("all_decks"), F.sum("build").alias("second_decks"))
    )
    build_inclusions, build_size = (
        F.when(F.col("build") == 1, F.col(build1_col)).otherwise(
            F.col(total_col) - F.col(build1_col)
        )
        for total_col, build1_col in (
            ("all_holding", "second_holding"),
            ("all_decks", "second_decks"),
        )
    )
    prior_rate = F.col("all_holding") / F.col("all_decks")
    smoothed_rate = (build_inclusions + PRIOR_DECKS * prior_rate) / (
        build_size + PRIOR_DECKS
    )
    return (
        skew_join(inclusion_counts, materialize_lookup(deck_counts), "commander_name")
        .withColumn("build", F.explode(F.lit([0, 1])))
        .filter(build_size > 0)
        .select("commander_name", "build", "card_name", smoothed_rate.alias("score"))
    )
