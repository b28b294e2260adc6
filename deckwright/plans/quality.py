"""Data quality checks for inconsistencies in the loaded tables that the marts would hide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.functions.cards import folded_name
from deckwright.functions.numbers import coalesce_zero
from deckwright.operators.joins import skew_join
from deckwright.operators.reshape import union_by_name
from deckwright.plans.cards import deduplicate_cards
from deckwright.plans.documents import latest_sightings
from deckwright.plans.marts import drop_null_card_names
from deckwright.sources.list_types import ListType


def find_key_conflicts(cards: DataFrame, commanders: DataFrame) -> DataFrame:
    """Find duplicate ids and shared names that would cause fan-out when used as join keys."""
    shared_names = (
        cards.filter(F.col("name").isNotNull())
        .groupBy(F.lit("shared_name").alias("kind"), F.col("name").alias("key_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("oracle_id").alias("id_count"),
            F.min("oracle_id").alias("first_id"),
        )
        .filter(F.col("id_count") > 1)
    )
    return union_by_name(
        [
            _find_duplicate_ids(cards, "repeated_card"),
            _find_duplicate_ids(commanders, "repeated_commander"),
            shared_names,
        ]
    )


def find_unmatched_names(recommendations: DataFrame, cards: DataFrame) -> DataFrame:
    """Find recommended names that match no card, and suggest a match by normalized name."""
    known_cards = deduplicate_cards(cards, "name").withColumnRenamed(
        "name", "card_name"
    )
    name_counts = (
        drop_null_card_names(recommendations)
        .groupBy("card_name")
        .agg(
            F.count("*").alias("recommendations"),
            F.count_distinct("commander_oracle_id").alias("commanders"),
        )
    )
    unmatched = name_counts.join(
        known_cards.select("card_name").distinct(), "card_name", "left_anti"
    )
    normalized_name = folded_name(F.col("card_name"))
    candidates = (
        known_cards.withColumn("folded", normalized_name)
        .groupBy("folded")
        .agg(
            F.count("*").alias("candidates"),
            F.min("oracle_id").alias("suggested_oracle_id"),
            F.min_by("card_name", "oracle_id").alias("suggested_name"),
        )
    )
    suggestions = skew_join(
        unmatched.withColumn("folded", normalized_name), candidates, "folded", "left"
    )
    return suggestions.withColumn("candidates", coalesce_zero("candidates")).drop(
        "folded"
    )


def find_legality_mismatches(cards: DataFrame, documents: DataFrame) -> DataFrame:
    """Find cards where the card table and the latest raw document disagree on eligibility."""
    stored = deduplicate_cards(cards, "name").withColumn("stored", F.lit(True))
    is_stored = F.col("stored").isNotNull()
    reason = F.col("reason")
    finding = (
        F.when(~is_stored, F.when(reason.isNull(), "not_loaded"))
        .when(F.col("line_id").isNull(), "no_document")
        .when(reason.isin("no_legality", "not_legal"), "not_legal")
        .when(reason.isin("no_games", "not_paper"), "not_paper")
    )
    name = F.when(is_stored, F.col("name")).otherwise(F.col("document_name"))
    return (
        stored.join(latest_sightings(documents), "oracle_id", "full")
        .select(
            "oracle_id",
            finding.alias("finding"),
            name.alias("name"),
            "legality",
            "line_id",
        )
        .filter(F.col("finding").isNotNull())
    )


def find_score_conflicts(
    recommendations: DataFrame, list_types: Sequence[ListType]
) -> DataFrame:
    """Find commander-card pairs whose measures differ across lists; the mart keeps one entry."""
    measures = {
        "synergy": "synergy_score",
        "num_decks": "num_decks",
        "potential_decks": "potential_decks",
    }
    min_max_aggs = [
        agg_func(column).alias(f"{prefix}_{name}")
        for name, column in measures.items()
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    tags = [list_type.recommendation_type for list_type in list_types]
    present_tags = [
        F.when(F.bool_or(F.col("recommendation_type") == tag), tag) for tag in tags
    ]
    conflict_flags = [F.col(f"min_{name}") != F.col(f"max_{name}") for name in measures]
    return (
        drop_null_card_names(recommendations)
        .groupBy("commander_oracle_id", "card_name")
        .agg(
            F.count("*").alias("recommendations"),
            F.concat_ws(",", *present_tags).alias("lists"),
            *min_max_aggs,
        )
        .filter(F.greatest(*conflict_flags))
    )


def _find_duplicate_ids(df: DataFrame, conflict_type: str) -> DataFrame:
    duplicates = df.groupBy("oracle_id").count().filter(F.col("count") > 1)
    return duplicates.select(
        F.lit(conflict_type).alias("kind"),
        F.col("oracle_id").alias("key_value"),
        F.col("count").alias("row_count"),
        F.lit(1).cast("long").alias("id_count"),
        F.col("oracle_id").alias("first_id"),
    )
