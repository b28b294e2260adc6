"""Change data capture for cards: the differences between downloads that a full refresh loses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckwright.functions.numbers import coalesce_zero
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import keep_first
from deckwright.operators.reshape import union_by_name
from deckwright.plans.cards import deduplicate_cards
from deckwright.plans.documents import RULE_KEYS, parse_documents, rejection_reason
from deckwright.session import materialize
from deckwright.sources.schemas import CARD_FIELDS


def compare_cards(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return `old` and `new` structs, `action` and `changed_fields` per card in either input."""
    before = deduplicate_cards(stored).select(
        "oracle_id", F.struct(*stored.columns).alias("old")
    )
    after = incoming.select("oracle_id", F.struct(*incoming.columns).alias("new"))
    old, new = F.col("old"), F.col("new")
    field_diffs = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in sorted(CARD_FIELDS)
    ]
    changed_fields = F.when(
        old.isNotNull() & new.isNotNull(),
        F.nullif(F.concat_ws(",", *field_diffs), F.lit("")),
    )
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(F.col("changed_fields").isNotNull(), "update")
        .otherwise("same")
    )
    joined = before.join(after, "oracle_id", "full")
    return joined.withColumn("changed_fields", changed_fields).withColumn(
        "action", action
    )


def build_change_log(comparison: DataFrame) -> DataFrame:
    """Return each card's action with its incoming values, or its stored values if deleted."""
    card = F.coalesce("new", "old")
    attributes = [
        card[name].alias(name) for name in ("name", "oracle_text", "edhrec_rank")
    ]
    return comparison.select("oracle_id", "action", "changed_fields", *attributes)


def apply_card_changes(comparison: DataFrame) -> DataFrame:
    """Return the card table with all inserts, updates and deletes applied."""
    return comparison.filter(F.col("action") != "delete").select("new.*")


def find_cards_to_delete(stored: DataFrame, download: DataFrame) -> DataFrame:
    """Return the stored cards that loading the documents in `download` would delete.

    `reason` is the rejection reason of the card's last document, or `not_in_download` if it has
    no document.
    """
    validated = parse_documents(download, *RULE_KEYS).select(
        "card.oracle_id", "line_id", rejection_reason(F.col("card")).alias("reason")
    )
    eligible_first = [F.col("reason").isNotNull(), F.desc("line_id")]
    deduplicated = keep_first(
        validated.dropna(subset="oracle_id"), ["oracle_id"], eligible_first
    )
    reason = F.when(F.col("line_id").isNull(), "not_in_download").otherwise(
        F.col("reason")
    )
    return (
        deduplicate_cards(stored, "name")
        .join(deduplicated, "oracle_id", "left")
        .select("oracle_id", "name", reason.alias("reason"))
        .dropna(subset="reason")
    )


def add_dependent_counts(
    cards: DataFrame,
    recommendations: DataFrame,
    decks: DataFrame,
    deck_cards: DataFrame,
) -> DataFrame:
    """Add reference counts for each card, matched by name.

    Counts the commanders that recommend the card, the decks that contain it and the decks that use
    it as their commander.
    """
    refs_by_role = {
        "recommended_by": recommendations.select("card_name", "commander_oracle_id"),
        "decks_holding": deck_cards.select(
            "card_name", F.col("deck_id").cast("string")
        ),
        "decks_led": decks.select("commander_name", F.col("deck_id").cast("string")),
    }
    refs = union_by_name(
        [
            df.toDF("name", "by").withColumn("role", F.lit(role))
            for role, df in refs_by_role.items()
        ]
    )
    cards = materialize(cards)
    counts = (
        skew_join(
            refs,
            materialize_lookup(cards.select("name").distinct()),
            "name",
            "left_semi",
        )
        .distinct()
        .groupBy("name")
        .agg(*(F.count_if(F.col("role") == role).alias(role) for role in refs_by_role))
    )
    return skew_join(cards, counts, "name", "left").select(
        *cards.columns, *map(coalesce_zero, refs_by_role)
    )


def build_version_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each card's name, text and legality across downloads.

    Documents are first deduplicated by card and export time, so each window partition has at most
    one row per download, no matter how many duplicates a card has.
    """
    state = F.struct(
        "card.name",
        "card.oracle_text",
        F.col("card.legalities.commander").alias("legality"),
    )
    snapshots = (
        parse_documents(documents, "name", "oracle_text")
        .select("card.oracle_id", "exported_at", "line_id", state.alias("state"))
        .filter(F.col("oracle_id").isNotNull())
    )
    card_window = Window.partitionBy("oracle_id").orderBy("exported_at")
    is_unchanged = F.lag("state").over(card_window).eqNullSafe(F.col("state"))
    return (
        keep_first(snapshots, ["oracle_id", "exported_at"], [F.desc("line_id")])
        .withColumn("unchanged", is_unchanged)
        .filter(~F.col("unchanged"))
        .select(
            "oracle_id",
            F.row_number().over(card_window).alias("version"),
            "state.*",
            F.col("exported_at").alias("valid_from"),
            F.lead("exported_at").over(card_window).alias("valid_to"),
        )
    )
