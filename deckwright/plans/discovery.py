"""Find related commanders and cards based on the cards that commanders share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.numbers import coalesce_zero
from deckwright.operators.components import connected_components
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.overlap import SetIndex
from deckwright.operators.ranking import top_k
from deckwright.operators.walk import random_walk_with_restart
from deckwright.plans.decks import get_card_lines, deduplicate_deck_headers
from deckwright.plans.marts import get_best_scores, key_cards
from deckwright.session import materialize


def find_similar_commanders(recommendations: DataFrame, limit: int) -> DataFrame:
    """Return each commander's `limit` nearest neighbors by Jaccard similarity of their key cards."""

    def jaccard(intersection_size: Column, set_size: Column) -> Column:
        return intersection_size / (F.col("probe_size") + set_size - intersection_size)

    index = _index_key_cards(recommendations, "commander_oracle_id")
    probes = index.as_probes()
    self_pairs = probes.select("probe_id", F.col("probe_id").alias("set_id")).distinct()
    candidates = index.best_candidates(probes, self_pairs, limit, jaccard)
    return (
        top_k(candidates, ["probe_id"], [F.desc("score"), "set_id"], limit)
        .select("probe_id", "place", "set_id", "shared", "score")
        .toDF(
            "commander_oracle_id",
            "place",
            "similar_oracle_id",
            "shared_cards",
            "similarity",
        )
    )


def recommend_commanders_for_owners(
    decks: DataFrame, deck_cards: DataFrame, recommendations: DataFrame, limit: int
) -> DataFrame:
    """Recommend commanders each owner has no deck for, ranked by the number of key cards owned."""
    index = _index_key_cards(recommendations, "commander_name")
    headers = (
        deduplicate_deck_headers(decks, "owner_id", "commander_name")
        .toDF("deck_id", "probe_id", "set_id")
        .dropna(subset="probe_id")
    )
    key_card_lines = index.known_items(
        get_card_lines(deck_cards).toDF("deck_id", "item")
    )
    owners = materialize_lookup(headers.select("deck_id", "probe_id"))
    owned_cards = materialize(
        skew_join(key_card_lines, owners, "deck_id").drop("deck_id").distinct()
    )
    existing_pairs = headers.select("probe_id", "set_id").distinct()
    candidates = index.best_candidates(
        owned_cards, existing_pairs, limit, lambda overlap, _: overlap
    )
    return (
        top_k(candidates, ["probe_id"], [F.desc("shared"), "set_size", "set_id"], limit)
        .select("probe_id", "place", "set_id", "shared", "set_size")
        .toDF("owner_id", "place", "commander_name", "owned_cards", "key_cards")
    )


def find_commander_families(
    recommendations: DataFrame, commanders: DataFrame, min_shared: int
) -> DataFrame:
    """Group commanders into connected components, linking those sharing at least `min_shared` key cards."""
    edges = materialize(
        _index_key_cards(recommendations, "commander_oracle_id").links(min_shared)
    )
    degrees = edges.groupBy("set_id").agg(F.sum("links")).toDF("oracle_id", "links")
    roots = connected_components(edges.select("set_id", "other_id")).toDF(
        "oracle_id", "root"
    )
    members = (
        commanders.select("oracle_id")
        .distinct()
        .join(roots, "oracle_id", "left")
        .join(degrees, "oracle_id", "left")
        .withColumn("family_id", F.coalesce("root", "oracle_id"))
    )
    non_root_counts = roots.groupBy("root").count().toDF("family_id", "besides_root")
    family_size = (F.zeroifnull("besides_root") + 1).alias("family_size")
    return skew_join(members, non_root_counts, "family_id", "left").select(
        "oracle_id", "family_id", family_size, coalesce_zero("links")
    )


def score_cards_by_random_walk(
    recommendations: DataFrame, start: str, steps: int, restart_prob: float
) -> DataFrame:
    """Score cards by a random walk with restart from commander `start` over positive-synergy edges.

    `is_new` flags cards that the walk reaches only through other commanders.
    """
    scores = get_best_scores(recommendations, "commander_name").toDF(
        "left", "right", "weight"
    )
    edges = materialize(scores.filter(F.col("weight") > 0))
    start_edges = edges.filter(F.col("left") == start)
    return (
        random_walk_with_restart(edges, start, steps, restart_prob)
        .join(start_edges, "right", "left")
        .select("right", "mass", F.col("weight").isNull())
        .toDF("card_name", "score", "is_new")
    )


def _index_key_cards(recommendations: DataFrame, commander_col: str) -> SetIndex:
    return SetIndex.of(key_cards(recommendations, commander_col).toDF("set_id", "item"))
