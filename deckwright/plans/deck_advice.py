"""Per-deck analysis: legality checks, commander fit scores and recommended changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.numbers import coalesce_zero
from deckwright.operators.baskets import MAX_ITEMS, top_k_missing
from deckwright.operators.joins import flag_matches, materialize_lookup, skew_join
from deckwright.operators.reshape import union_by_name
from deckwright.plans.cards import filter_commander_cards, deduplicate_cards
from deckwright.plans.decks import build_deck_baskets, deduplicate_deck_headers
from deckwright.plans.documents import with_legality
from deckwright.plans.marts import get_best_scores
from deckwright.session import materialize


def recommend_upgrades(
    decks: DataFrame, deck_cards: DataFrame, recommendations: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` cards missing from each deck, ranked by positive synergy score."""
    candidates = get_best_scores(recommendations, "commander_name").filter(
        (F.col("synergy_score") > 0) & (F.col("card_name") != F.col("commander_name"))
    )
    headers = deduplicate_deck_headers(decks, "commander_name").dropna()
    # Add a line with a null card per header so that decks without lines get an empty basket.
    baskets = materialize(
        build_deck_baskets(
            union_by_name([deck_cards, decks.select("deck_id")]), headers
        )
    )
    order_by = [F.desc("synergy_score"), "card_name"]
    return top_k_missing(baskets, candidates, "card_name", order_by, limit).select(
        "deck_id", "place", "commander_name", "card_name", "synergy_score"
    )


def compute_fit_scores(
    decks: DataFrame, deck_cards: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Score how well each deck's cards fit its commander and identify the first card to cut.

    Each deck is joined to its commander's scores as a map, which avoids shuffling one row per card.
    Scores are split into hash buckets (`page`) only for commanders with more than `MAX_ITEMS`.
    """
    headers = deduplicate_deck_headers(decks, "commander_name")
    scores = materialize(get_best_scores(recommendations, "commander_name"))
    page_counts = scores.groupBy("commander_name").agg(
        F.ceil(F.count("*") / MAX_ITEMS).alias("pages")
    )
    page_counts = materialize_lookup(page_counts.filter(F.col("pages") > 1))

    def hash_to_page(card: Column) -> Column:
        return F.zeroifnull(F.pmod(F.xxhash64(card), F.col("pages")))

    entries = F.collect_list(F.struct("card_name", "synergy_score"))
    score_maps = (
        skew_join(scores, page_counts, "commander_name", "left")
        .groupBy("commander_name", hash_to_page(F.col("card_name")).alias("page"))
        .agg(F.map_from_entries(entries).alias("scores"))
    )
    is_paged = F.col("pages").isNotNull()
    items = F.col("items")
    page_ids = F.when(
        is_paged, F.array_distinct(F.transform(items, hash_to_page))
    ).otherwise(F.lit([0]))
    page_items = F.filter(items, lambda card: hash_to_page(card) == F.col("page"))
    paged_baskets = (
        skew_join(
            build_deck_baskets(deck_cards, headers),
            page_counts,
            "commander_name",
            "left",
        )
        .withColumn("page", F.explode(page_ids))
        .withColumn("items", F.when(is_paged, page_items).otherwise(items))
    )
    matched_cards = F.array_intersect(items, F.map_keys("scores"))
    scored = (
        skew_join(paged_baskets, score_maps, ["commander_name", "page"], "left")
        .select(
            "deck_id",
            "size",
            "scores",
            F.explode_outer(matched_cards).alias("card_name"),
        )
        .withColumn("synergy_score", F.col("scores")[F.col("card_name")])
    )
    score = F.col("synergy_score")
    deck_stats = scored.groupBy("deck_id").agg(
        F.max("size").alias("cards"),
        F.count(score).alias("scored_cards"),
        F.count_if(score < 0).alias("avoid_cards"),
        F.sum(F.when(score > 0, score)).alias("total_synergy"),
        F.min(F.when(score < 0, F.struct(score, "card_name")))["card_name"].alias(
            "cut_first"
        ),
    )
    totals = map(
        coalesce_zero, ("cards", "scored_cards", "avoid_cards", "total_synergy")
    )
    return headers.join(deck_stats, "deck_id", "left").select(
        *headers.columns, *totals, "cut_first"
    )


def check_legality(
    decks: DataFrame, deck_cards: DataFrame, cards: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the first failed legality check, or `ok`, for each deck with a header or a line.

    A name is legal if any card with that name in the card table is legal in its latest document.
    """
    card_legality = materialize(
        with_legality(deduplicate_cards(cards, "name"), documents)
    )
    commanders = filter_commander_cards(cards, "name").join(
        card_legality.filter("is_legal"), ["oracle_id", "name"]
    )
    commanders = commanders.withColumnRenamed("name", "commander_name")
    headers = deduplicate_deck_headers(decks, "commander_name")
    headers = flag_matches(headers, commanders, "commander_name", "is_led")

    legality_by_name = (
        card_legality.groupBy("name")
        .agg(F.max("is_legal"))
        .toDF("card_name", "is_legal")
    )
    deck_items = build_deck_baskets(deck_cards).select(
        "deck_id", F.explode_outer("items").alias("card_name")
    )
    unlisted_card = F.when(F.col("is_legal").isNull(), F.col("card_name"))
    illegal_card = F.when(~F.col("is_legal"), F.col("card_name"))
    deck_stats = (
        skew_join(deck_items, materialize_lookup(legality_by_name), "card_name", "left")
        .groupBy("deck_id")
        .agg(
            F.count("card_name").alias("cards"),
            F.count(unlisted_card).alias("unlisted_cards"),
            F.min(unlisted_card).alias("first_unlisted"),
            F.count(illegal_card).alias("illegal_cards"),
            F.min(illegal_card).alias("first_illegal"),
        )
    )
    status = (
        F.when(F.col("is_led").isNull(), "no_header")
        .when(~F.col("is_led"), "bad_commander")
        .when(F.zeroifnull("cards") == 0, "empty")
        .when(F.col("unlisted_cards") > 0, "unlisted_cards")
        .when(F.col("illegal_cards") > 0, "illegal_cards")
        .otherwise("ok")
    )
    return headers.join(deck_stats, "deck_id", "full").select(
        "deck_id",
        status.alias("status"),
        coalesce_zero("cards"),
        coalesce_zero("unlisted_cards"),
        "first_unlisted",
        coalesce_zero("illegal_cards"),
        "first_illegal",
    )


def compute_swap_uptake(
    swaps: DataFrame, decks: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Summarize the synergy scores of cards swapped into and out of each commander's decks."""
    valid_swaps = (
        swaps.drop("swapped_at")
        .filter(F.col("added_card") != F.col("removed_card"))
        .distinct()
    )
    scored = skew_join(
        valid_swaps,
        deduplicate_deck_headers(decks, "commander_name").dropna(),
        "deck_id",
    )
    scores = materialize_lookup(get_best_scores(recommendations, "commander_name"))
    for side in ("added", "removed"):
        join_keys = ["commander_name", f"{side}_card"]
        scored = skew_join(scored, scores.toDF(*join_keys, side), join_keys, "left")
    added_score = F.col("added")
    removed_score = F.col("removed")
    has_both_scores = added_score.isNotNull() & removed_score.isNotNull()
    return scored.groupBy("commander_name").agg(
        F.count("*").alias("swaps"),
        F.count_if(added_score > 0).alias("added_as_advised"),
        F.count_if(removed_score < 0).alias("removed_as_advised"),
        F.count_if(has_both_scores).alias("scored_swaps"),
        F.avg(F.when(has_both_scores, added_score)).alias("avg_added_score"),
        F.avg(F.when(has_both_scores, removed_score)).alias("avg_removed_score"),
    )
