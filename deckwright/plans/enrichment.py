"""Enrich commanders with the provider's lookup responses and unnest them into child rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.keys import NESTING_SEPARATOR, PARENT_TABLE, surrogate_key
from deckwright.operators.joins import skew_join
from deckwright.operators.reshape import flatten
from deckwright.plans.cards import filter_commander_cards
from deckwright.plans.responses import (
    filter_by_fields,
    latest_run_id,
    explode_list_entries,
    get_latest_bodies,
    get_latest_successful_responses,
)
from deckwright.sources.schemas import (
    ENRICHMENT_FIELDS,
    ENTRY_KEY,
    LIST_FIELDS,
    SOURCE_SCHEMAS,
    STATISTICS_BODY_SCHEMA,
    STATISTICS_FIELD,
)


def attach_lookups(
    commanders: DataFrame,
    responses: DataFrame,
    fields: Sequence[str] = ENRICHMENT_FIELDS,
) -> DataFrame:
    """Join each field's latest successful response body to commanders by name; null if none exists."""
    bodies = get_latest_bodies(responses, fields).withColumnRenamed(
        "commander_name", "name"
    )
    return skew_join(commanders, bodies, "name", "left")


def find_incomplete_commanders(enriched: DataFrame) -> DataFrame:
    """Return commanders from `attach_lookups` that lack a lookup, with their `missing_fields`."""
    with_missing_fields = enriched.select(
        "oracle_id", "name", _missing_fields().alias("missing_fields")
    )
    return with_missing_fields.filter(F.size("missing_fields") > 0)


def build_parent_rows(enriched: DataFrame, load_id: str) -> DataFrame:
    """Return commanders from `attach_lookups` that have every lookup, adding `row_id` and `load_id`.

    Statistics are included both as the raw body and as flattened `commander_data__...` columns.
    """
    complete = _add_flattened_statistics(
        enriched.filter(F.size(_missing_fields()) == 0)
    )
    return complete.select(
        _parent_key().alias("row_id"), F.lit(load_id).alias("load_id"), "*"
    )


def compute_load_id(responses: DataFrame) -> str:
    """Return a deterministic load ID that changes only when new responses arrive."""
    max_run_id, response_count = responses.select(F.max("run_id"), F.count("*")).first()
    return f"run-{max_run_id or 0}-responses-{response_count}"


def build_child_rows(
    enriched: DataFrame, fields: Sequence[str] = LIST_FIELDS
) -> DataFrame:
    """Unnest all list bodies in one pass into rows that reference their commander's `row_id`."""
    with_parent_id = enriched.withColumn("parent_id", _parent_key())
    bodies = with_parent_id.unpivot(
        ["oracle_id", "parent_id"], list(fields), "field", "body"
    )
    return add_child_key(
        explode_list_entries(bodies, "oracle_id", "parent_id", "field")
    )


def add_child_key(entries: DataFrame) -> DataFrame:
    """Prepend a `row_id` surrogate key that is stable across reruns."""
    return entries.select(
        surrogate_key("commander_lists", *ENTRY_KEY).alias("row_id"), "*"
    )


def flatten_statistics(cards: DataFrame, responses: DataFrame) -> DataFrame:
    """Flatten each commander's statistics object into `commander_data__...` columns."""
    enriched = attach_lookups(
        filter_commander_cards(cards, "name"), responses, [STATISTICS_FIELD]
    )
    return _add_flattened_statistics(enriched).drop(STATISTICS_FIELD)


def upsert_lists(
    existing: DataFrame,
    commanders: DataFrame,
    responses: DataFrame,
    fields: Sequence[str],
) -> DataFrame:
    """Upsert the lists fetched by the latest run into the existing child rows.

    A fetched list replaces the commander's rows for that field under every header, even if it is
    empty. `origin` is `fresh` for newly fetched rows and `stored` for retained ones.
    """
    latest_run = responses.filter(F.col("run_id") == latest_run_id(responses))
    fetched = get_latest_successful_responses(
        filter_by_fields(latest_run, fields)
    ).select("commander_name", "field", "body")
    parents = commanders.select(
        F.col("row_id").alias("parent_id"), F.col("name").alias("commander_name")
    )
    updates = skew_join(parents, fetched, "commander_name")
    merge_keys = ["parent_id", "field"]
    unchanged_rows = skew_join(
        existing, updates.select(*merge_keys), merge_keys, "left_anti"
    )

    columns = SOURCE_SCHEMAS["commander_lists"].names
    new_rows = explode_list_entries(updates, *merge_keys).select(
        *columns, F.lit("fresh").alias("origin")
    )
    return add_child_key(
        new_rows.union(unchanged_rows.select(*columns, F.lit("stored")))
    )


def _add_flattened_statistics(enriched: DataFrame) -> DataFrame:
    parsed = enriched.select(
        F.struct("*").alias("row"),
        F.from_json(STATISTICS_FIELD, STATISTICS_BODY_SCHEMA).alias(STATISTICS_FIELD),
    )
    return (
        flatten(parsed, NESTING_SEPARATOR, keep=["row"])
        .select("row.*", "*")
        .drop("row")
    )


def _parent_key() -> Column:
    return surrogate_key(PARENT_TABLE, "oracle_id")


def _missing_fields() -> Column:
    missing_names = [
        F.when(F.col(field).isNull(), field) for field in ENRICHMENT_FIELDS
    ]
    return F.array_compact(F.array(*missing_names))
