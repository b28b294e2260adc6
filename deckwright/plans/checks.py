"""Data quality checks for the source tables' documented key, value and referential constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.operators.joins import flag_matches, skew_join
from deckwright.operators.reshape import union_by_name
from deckwright.sources.schemas import ENTRY_KEY

# Accepted rarity values, per the source documentation.
RARITIES = ("common", "uncommon", "rare", "mythic")


def run_source_checks(
    cards: DataFrame,
    commanders: DataFrame,
    commander_lists: DataFrame,
    list_types: DataFrame,
) -> DataFrame:
    """Return one row per check, with `checked` and `failed` row counts and a `passed` flag.

    Each table is first aggregated to counts per key, so foreign keys are checked once per key.
    """
    return union_by_name(
        [
            _check_cards(cards),
            _check_commanders(commanders, cards),
            _check_lists(commander_lists, commanders, list_types),
        ]
    )


def find_list_violations(
    commanders: DataFrame, commander_lists: DataFrame, list_types: DataFrame
) -> DataFrame:
    """Return one row per list entry and violation. Valid entries produce no rows."""
    list_card_keys = ["parent_id", "field", "header", "name"]
    duplicates = (
        commander_lists.groupBy(*list_card_keys)
        .agg(F.min("list_idx").alias("first_idx"), F.max("list_idx").alias("last_idx"))
        .filter(F.col("first_idx") < F.col("last_idx"))
    )
    entries = skew_join(
        _add_reference_flags(commander_lists, commanders, list_types),
        duplicates,
        list_card_keys,
        "left",
    )
    has_rate = F.col("num_decks").isNotNull() & (F.col("potential_decks") > 0)
    violations = {
        "orphan": ~F.col("has_parent"),
        "unknown_list": ~F.col("is_known_list"),
        "no_name": F.col("name").isNull(),
        "no_rate": ~has_rate.eqNullSafe(True),
        "rate_out_of_range": _is_rate_out_of_range(),
        "no_synergy": F.col("synergy").isNull(),
        "repeated_card": F.col("list_idx") > F.col("first_idx"),
    }
    violation = F.explode(
        F.array(*(F.when(cond, name) for name, cond in violations.items()))
    )
    return entries.select(
        *ENTRY_KEY, violation.alias("fault"), "name", "num_decks", "potential_decks"
    ).filter(F.col("fault").isNotNull())


def _check_cards(cards: DataFrame) -> DataFrame:
    id_counts = cards.groupBy("oracle_id").agg(
        F.count("*").alias("rows"),
        F.count_if(~F.col("rarity").isin(*RARITIES)).alias("odd_rarity"),
    )
    violations = {
        **_key_violation_counts("card"),
        "card_rarity_accepted": F.col("odd_rarity"),
    }
    return _aggregate_check_results("oracle_cards", id_counts, violations)


def _check_commanders(commanders: DataFrame, cards: DataFrame) -> DataFrame:
    id_counts = commanders.groupBy("oracle_id").agg(F.count("*").alias("rows"))
    violations = {
        **_key_violation_counts("commander"),
        "commander_has_card": F.when(~F.col("has_card"), F.col("rows")),
    }
    flagged = flag_matches(id_counts, cards, "oracle_id", "has_card")
    return _aggregate_check_results("commanders", flagged, violations)


def _check_lists(
    commander_lists: DataFrame, commanders: DataFrame, list_types: DataFrame
) -> DataFrame:
    list_counts = commander_lists.groupBy("parent_id", "field", "header").agg(
        F.count("*").alias("rows"),
        F.count_if(_is_rate_out_of_range()).alias("out_of_range"),
    )
    violations = {
        "list_has_parent": F.when(~F.col("has_parent"), F.col("rows")),
        "list_type_accepted": F.when(~F.col("is_known_list"), F.col("rows")),
        "inclusion_rate_in_range": F.col("out_of_range"),
    }
    flagged = _add_reference_flags(list_counts, commanders, list_types)
    return _aggregate_check_results("commander_lists", flagged, violations)


def _key_violation_counts(entity: str) -> dict[str, Column]:
    has_id = F.col("oracle_id").isNotNull()
    row_count = F.col("rows")
    return {
        f"{entity}_id_not_null": F.when(~has_id, row_count),
        f"{entity}_id_unique": F.when(has_id, row_count - 1),
    }


def _aggregate_check_results(
    table_name: str, key_counts: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Sum `rows` and each check's violation count over `key_counts`; return one row per check."""
    counts = {"checked": F.col("rows"), **violations}
    totals = key_counts.agg(
        *(F.zeroifnull(F.sum(col)).alias(name) for name, col in counts.items())
    )
    return totals.unpivot("checked", list(violations), "check_name", "failed").select(
        "check_name",
        F.lit(table_name).alias("table_name"),
        "checked",
        "failed",
        (F.col("failed") == 0).alias("passed"),
    )


def _add_reference_flags(
    entries: DataFrame, commanders: DataFrame, list_types: DataFrame
) -> DataFrame:
    parents = commanders.select(
        F.col("row_id").alias("parent_id"), F.lit(True).alias("has_parent")
    )
    known_types = list_types.select(
        "field", "header", F.lit(True).alias("is_known_list")
    )
    joined = entries.join(known_types, ["field", "header"], "left").join(
        parents, "parent_id", "left"
    )
    return joined.fillna(False, ["has_parent", "is_known_list"])


def _is_rate_out_of_range() -> Column:
    potential_decks = F.col("potential_decks")
    return (potential_decks > 0) & ~F.col("num_decks").between(0, potential_decks)
