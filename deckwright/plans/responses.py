"""Filter and deduplicate provider responses, and parse their list entries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.bodies import is_json_object
from deckwright.functions.keys import normalize_header
from deckwright.operators.ranking import keep_first
from deckwright.sources.provider import HTTP_OK
from deckwright.sources.schemas import LIST_BODY_SCHEMA

LOOKUP_PREFIX = "get_"


def get_lookup_name(field: str) -> str:
    """Return the name of the provider lookup that populates an enrichment field."""
    return LOOKUP_PREFIX + field


def is_successful() -> Column:
    """Return whether a response has an OK status and a valid JSON object body; never null."""
    return F.col("http_status").eqNullSafe(HTTP_OK) & is_json_object(F.col("body"))


def recency_key() -> Column:
    """Return a sort key that orders responses from oldest to newest."""
    return F.struct("requested_at", "response_id")


def latest_run_id(responses: DataFrame) -> Column:
    """Return the maximum `run_id` as a scalar subquery."""
    return responses.select(F.max("run_id")).scalar()


def filter_by_fields(responses: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Filter responses to the lookups for `fields` and add a `field` column."""
    lookup = F.col("lookup")
    return responses.filter(
        lookup.isin([get_lookup_name(field) for field in fields])
    ).withColumn("field", F.substr(lookup, F.lit(len(LOOKUP_PREFIX) + 1)))


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Add the success flag `good` and drop the body, which is too large to shuffle."""
    return responses.withColumn("good", is_successful()).drop("body")


def get_latest_successful_responses(
    responses: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the latest successful response per commander name, lookup and `extra_keys`."""
    newest_first = [F.desc("requested_at"), F.desc("response_id")]
    return keep_first(
        responses.filter(is_successful()),
        ["commander_name", "lookup", *extra_keys],
        newest_first,
    )


def get_latest_bodies(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pivot each commander's latest successful bodies into one column per field, null if missing.

    Uses a single aggregation, so it supports both batch and streaming DataFrames.
    """
    latest_body_aggs = [
        F.max_by("body", F.when(F.col("field") == field, recency_key())).alias(field)
        for field in fields
    ]
    return (
        filter_by_fields(responses, fields)
        .filter(is_successful())
        .groupBy("commander_name")
        .agg(*latest_body_aggs)
    )


def explode_sections(bodies: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each list `body` into one row per top-level key: the raw `section` and `entries`."""
    parsed = F.from_json("body", LIST_BODY_SCHEMA)
    return bodies.select(*keep_cols, F.explode(parsed).alias("section", "entries"))


def explode_list_entries(bodies: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each list `body` into one row per entry, with `header`, `list_idx` and its fields."""
    return (
        explode_sections(bodies, *keep_cols)
        .withColumn("header", normalize_header(F.col("section")))
        .select(
            *keep_cols, "header", F.posexplode("entries").alias("list_idx", "entry")
        )
        .select(*keep_cols, "header", F.col("list_idx").cast("bigint"), "entry.*")
    )
