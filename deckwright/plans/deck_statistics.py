"""Statistics from submitted decks: popularity, inclusion rates, new card adoption and mana curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.functions.cards import is_land
from deckwright.functions.dates import to_utc_date
from deckwright.functions.numbers import coalesce_zero, safe_divide
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import keep_first, add_running_total
from deckwright.plans.cards import deduplicate_cards_by_name, deduplicate_cards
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
from deckwright.plans.marts import drop_null_card_names
from deckwright.plans.staging import TIE_BREAKERS
from deckwright.session import materialize

# Mana costs at or above this value share the last bucket of the mana curve.
MAX_MANA_BUCKET = 7


def compute_popularity(deck_cards: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each card's share of decks and its rank by that share, alongside the published rank.

    Ranks are computed over the distinct deck counts to avoid a global sort of the cards.
    """
    deck_counts = count_decks_per_card(
        build_deck_baskets(deck_cards), "num_decks"
    ).toDF("name", "num_decks")
    cards_with_counts = materialize(
        skew_join(
            deduplicate_cards(cards, "name", "edhrec_rank"), deck_counts, "name", "left"
        )
    )
    histogram = (
        cards_with_counts.dropna(subset="num_decks").groupBy("num_decks").count()
    )
    ranks = add_running_total(
        histogram, [], [F.desc("num_decks")], F.col("count"), "so_far"
    ).select("num_decks", (F.col("so_far") - F.col("count") + 1).alias("deck_rank"))
    total_decks = deck_cards.select(F.count_distinct("deck_id")).scalar()
    return skew_join(cards_with_counts, ranks, "num_decks", "left").select(
        "oracle_id",
        "name",
        coalesce_zero("num_decks"),
        F.try_divide(F.zeroifnull("num_decks"), total_decks).alias("deck_share"),
        "deck_rank",
        "edhrec_rank",
    )


def compare_inclusion_rates(
    recommendations: DataFrame, deck_cards: DataFrame
) -> DataFrame:
    """Compare the provider's inclusion rates with those observed in submitted decks."""
    keys = ["commander_name", "card_name"]
    rate = safe_divide(F.col("num_decks"), F.col("potential_decks"))
    with_rate = drop_null_card_names(recommendations).filter(rate.isNotNull())
    published = keep_first(with_rate, keys, TIE_BREAKERS).select(
        *keys, rate.alias("published_rate")
    )
    codes = build_card_codes(deck_cards)
    decks = get_commander_decks(deck_cards)
    observed = codes.decode(
        count_decks_per_commander_card(
            codes.encode(deck_cards), decks, "observed_holding"
        )
    )
    joined = skew_join(
        published.join(observed, keys, "left"),
        count_decks(deck_cards, "observed_decks", "commander_name"),
        "commander_name",
    )
    return (
        joined.select(
            *keys, "published_rate", "observed_decks", coalesce_zero("observed_holding")
        )
        .withColumn(
            "observed_rate", F.col("observed_holding") / F.col("observed_decks")
        )
        .withColumn("gap", F.col("observed_rate") - F.col("published_rate"))
    )


def compute_adoption_rates(
    cards: DataFrame,
    decks: DataFrame,
    deck_cards: DataFrame,
    num_periods: int,
    period_days: int,
) -> DataFrame:
    """Compute each card's share of saved decks in each of the first `num_periods` periods after release.

    Decks are aggregated by day and release dates are exploded into one row per day, which turns
    the range join between cards and decks into a small equi-join on date.
    """
    released_cards = deduplicate_cards(cards, "name", "released_at").dropna()
    deck_dates = deduplicate_deck_headers(decks, "saved_at").select(
        "deck_id", to_utc_date(F.col("saved_at")).alias("day")
    )
    max_age_days = num_periods * period_days - 1
    age_days = F.datediff("day", "released_at")
    period = F.floor(age_days / period_days).cast("int").alias("period")

    period_totals = (
        released_cards.select("released_at")
        .distinct()
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(max_age_days))))
        .withColumn("day", F.date_add("released_at", "offset"))
        .join(deck_dates.groupBy("day").count(), "day")
        .groupBy("released_at", period)
        .agg(F.sum("count").alias("decks_saved"))
    )
    card_periods = materialize(skew_join(released_cards, period_totals, "released_at"))
    releases = card_periods.select("name", "released_at").distinct()
    lines = get_card_lines(deck_cards).withColumnRenamed("card_name", "name")
    lines = skew_join(
        lines,
        materialize_lookup(releases.select("name").distinct()),
        "name",
        "left_semi",
    )
    daily_counts = count_decks(
        skew_join(lines, deck_dates, "deck_id"), "decks", "name", "day"
    )
    inclusion_counts = (
        skew_join(daily_counts, releases, "name")
        .filter(age_days.between(0, max_age_days))
        .groupBy("name", "released_at", period)
        .agg(F.sum("decks").alias("decks_holding"))
    )
    joined = skew_join(
        card_periods, inclusion_counts, ["name", "released_at", "period"], "left"
    )
    return joined.select(
        "oracle_id",
        "period",
        "name",
        "released_at",
        "decks_saved",
        coalesce_zero("decks_holding"),
    ).withColumn("adoption", F.col("decks_holding") / F.col("decks_saved"))


def compute_mana_curves(deck_cards: DataFrame, cards: DataFrame) -> DataFrame:
    """Count nonland cards by commander and mana cost, as a total and a per-deck average."""
    cost_bucket = F.floor(
        F.greatest(F.least("cmc", F.lit(MAX_MANA_BUCKET)), F.lit(0))
    ).cast("int")
    costs = (
        deduplicate_cards_by_name(cards, "cmc", "type_line")
        .filter(F.col("cmc").isNotNull() & ~is_land(F.col("type_line")))
        .select("card_name", cost_bucket.alias("cost"))
    )
    lines = get_commander_lines(deck_cards, "quantity")
    # Each card in a deck counts once, even if its quantity is missing; few lines add extra copies.
    extra_copies = (
        lines.filter(F.col("quantity") > 1)
        .groupBy("commander_name", "card_name", "deck_id")
        .agg(F.max("quantity") - 1)
    )
    codes = build_card_codes(deck_cards)
    decks = get_commander_decks(deck_cards)
    first_copies = codes.decode(
        count_decks_per_commander_card(codes.encode(lines), decks, "copies")
    )
    all_copies = first_copies.union(extra_copies.drop("deck_id"))
    curves = (
        skew_join(all_copies, costs, "card_name")
        .groupBy("commander_name", "cost")
        .agg(F.sum("copies").alias("copies"))
    )
    return curves.join(
        count_decks(decks, "decks", "commander_name"), "commander_name"
    ).withColumn("copies_per_deck", F.col("copies") / F.col("decks"))
