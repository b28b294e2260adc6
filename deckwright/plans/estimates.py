"""Approximate aggregations with known error bounds, at a fraction of the cost of exact results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.baskets import (
    build_baskets,
    repartition_by_size,
    explode_baskets,
)
from deckwright.operators.codes import Codes
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import top_k
from deckwright.operators.sketches import estimate_distinct, find_heavy_hitters
from deckwright.plans.decks import (
    build_card_codes,
    get_card_lines,
    count_decks_per_commander_card,
    deduplicate_deck_headers,
    get_commander_decks,
    get_commander_lines,
)
from deckwright.session import materialize

# Accuracy for `percentile_approx`; the relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def estimate_card_reach(decks: DataFrame, deck_cards: DataFrame) -> DataFrame:
    """Estimate the number of distinct owners and commanders that play each card.

    Each deck is joined to its header as one array of card codes. Decks with the same commander
    share many cards, so partitioning by commander leaves few partial sketches to merge per card.
    """
    lines = get_card_lines(deck_cards)
    codes = Codes.of(lines, "card_name")
    line_counts = materialize(lines.groupBy("deck_id").count())
    headers = materialize(deduplicate_deck_headers(decks, "owner_id", "commander_name"))
    group_sizes = line_counts.join(headers, "deck_id").groupBy("commander_name")
    group_sizes = materialize(group_sizes.agg(F.sum("count").alias("count")))
    baskets = build_baskets(
        codes.encode(lines), "card_name", counts=line_counts, facts=headers
    )
    return codes.decode(
        explode_baskets(
            repartition_by_size(
                baskets, "commander_name", ["deck_id", "items"], group_sizes
            ),
            "card_name",
        )
        .groupBy("card_name")
        .agg(
            estimate_distinct(F.col("owner_id")).alias("approx_owners"),
            estimate_distinct(F.col("commander_name")).alias("approx_commanders"),
        )
    )


def estimate_synergy_percentiles(
    recommendations: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate synergy score percentiles per recommendation type and overall (`all`)."""
    fractions = [percentile / 100 for percentile in percentiles]
    groups = F.array("recommendation_type", F.lit("all"))
    summaries = (
        recommendations.dropna(subset="synergy_score")
        .withColumn("recommendation_type", F.explode(groups))
        .groupBy("recommendation_type")
        .agg(
            F.count("*").alias("scores"),
            F.percentile_approx("synergy_score", fractions, _PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    percentile_pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), "values"))
    return summaries.select(
        "*", percentile_pairs.alias("percentile", "synergy")
    ).select("recommendation_type", "percentile", "scores", "synergy")


def estimate_most_played_cards(deck_cards: DataFrame, min_share: float) -> DataFrame:
    """Find cards that appear on at least `min_share` of all deck lines, using bounded memory."""
    heavy_hitters = find_heavy_hitters(deck_cards, "card_name", min_share)
    return heavy_hitters.toDF("card_name", "approx_lines", "total_lines")


def estimate_inclusion_rates(
    deck_cards: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Estimate inclusion rates from a sample of up to `sample_size` whole decks per commander.

    The decks with the lowest hashes are selected, so the sample is uniform and independent of
    row order and task retries.
    """
    codes = build_card_codes(deck_cards)
    lines = codes.encode(get_commander_lines(deck_cards))
    deck_keys = ["commander_name", "deck_id"]
    all_decks = get_commander_decks(deck_cards)
    hash_order = [F.xxhash64(F.lit(seed), *deck_keys), "deck_id"]
    sampled_decks = top_k(all_decks, ["commander_name"], hash_order, sample_size)
    sampled_lines = skew_join(
        lines,
        materialize_lookup(sampled_decks.select(*deck_keys)),
        deck_keys,
        "left_semi",
    )
    inclusion_counts = codes.decode(
        count_decks_per_commander_card(sampled_lines, all_decks, "sample_holding")
    )
    deck_counts = all_decks.groupBy("commander_name").agg(
        F.count("*").alias("potential_decks")
    )
    actual_sample_size = F.least("potential_decks", F.lit(sample_size))
    return skew_join(
        inclusion_counts, materialize_lookup(deck_counts), "commander_name", "left"
    ).select(
        "commander_name",
        "card_name",
        "potential_decks",
        actual_sample_size.alias("sample_decks"),
        "sample_holding",
        (F.col("sample_holding") / actual_sample_size).alias("approx_rate"),
    )
