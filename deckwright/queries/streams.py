"""Streaming queries that process all available input and return the updated table.

Reuse the same `folder` to incrementally process only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from deckwright.sources.database import Database, Folders
from deckwright.sources.list_types import get_required_fields
from deckwright.streaming.cards import LegalCards
from deckwright.streaming.decks import DeckInclusion, TrendingCommanders
from deckwright.streaming.lookups import (
    BestRecommendations,
    EnrichmentReadiness,
    LookupFailures,
)


def stream_card_upserts(
    spark: SparkSession, data_dir: Folders, *, folder: str | None = None
) -> DataFrame:
    """Return the legal paper cards based on each card's latest document.

    One row per card. A late-arriving older document neither overwrites a newer one nor restores a
    deleted card.
    """
    return LegalCards(
        Database(spark, data_dir).stream("card_documents"), folder
    ).catch_up()


def stream_enrichment_readiness(
    spark: SparkSession, data_dir: Folders, *, folder: str | None = None
) -> DataFrame:
    """Track which commanders completed all 13 lookups in each run, and when.

    One row per run and commander name; `completed_at` is null until the last lookup succeeds.
    """
    tables = Database(spark, data_dir)
    required_fields = get_required_fields(tables.read("list_types"))
    return EnrichmentReadiness(
        tables.stream("lookup_responses"), required_fields, folder
    ).catch_up()


def stream_card_recommendations(
    spark: SparkSession, data_dir: Folders, *, folder: str | None = None
) -> DataFrame:
    """Return the best recommendation per commander and card from the latest responses.

    A newer response replaces the entire list, so cards it no longer contains are removed.
    """
    tables = Database(spark, data_dir)
    responses = tables.stream("lookup_responses")
    list_types, cards = tables.read_all("list_types", "oracle_cards")
    return BestRecommendations(responses, list_types, cards, folder).catch_up()


def stream_lookup_failures(
    spark: SparkSession, data_dir: Folders, *, folder: str | None = None
) -> DataFrame:
    """Return hourly provider health metrics: requests, retries and failures by type.

    One row per UTC hour with at least one response. Redelivered responses are deduplicated.
    """
    return LookupFailures(
        Database(spark, data_dir).stream("lookup_responses"), folder
    ).catch_up()


def stream_deck_inclusion(
    spark: SparkSession, data_dir: Folders, *, folder: str | None = None
) -> DataFrame:
    """Compute inclusion rates from deck headers and deck lines, regardless of arrival order.

    One row per commander and card. A deck is counted once it has a header and at least one card.
    """
    tables = Database(spark, data_dir)
    return DeckInclusion(
        tables.stream("decks"), tables.stream("deck_cards"), folder
    ).catch_up()


def stream_trending_commanders(
    spark: SparkSession,
    data_dir: Folders,
    *,
    weeks: int = 4,
    limit: int = 10,
    folder: str | None = None,
) -> DataFrame:
    """Rank trending commanders by deck count over windows that slide weekly.

    Returns the top `limit` commanders per window of `weeks` weeks, using deck save time as event
    time. A new window starts every Monday (UTC).
    """
    decks = Database(spark, data_dir).stream("decks")
    return TrendingCommanders(decks, weeks, limit, folder).catch_up()
