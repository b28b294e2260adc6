"""Enrich commanders with their 13 lookups and load their lists as child rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deckwright.errors import IncompleteEnrichmentError
from deckwright.plans import enrichment
from deckwright.plans.cards import filter_commander_cards
from deckwright.plans.lookup_health import owed_lookups
from deckwright.session import materialize
from deckwright.sources.database import Database
from deckwright.sources.list_types import get_list_fields, get_required_fields
from deckwright.sources.warehouse import (
    Destinations,
    Warehouse,
    overwrite_in_warehouses,
)

log = logging.getLogger(__name__)

_MAX_ERROR_EXAMPLES = 3


@dataclass(frozen=True)
class EnrichmentReport:
    """Counts of commanders enriched and quarantined as incomplete in one load."""

    load_id: str
    enriched: int
    set_aside: int


def enrich(
    card_database: Database,
    raw: Database,
    destinations: Destinations,
    destination: str = "both",
    strict: bool = True,
) -> EnrichmentReport:
    """Run enrichment once and overwrite `commanders` and `commander_lists` in each destination.

    A commander needs a valid response for all 13 lookups. With `strict`, any incomplete commander
    fails the job before it writes; otherwise they are quarantined in `commanders_set_aside`.
    """
    warehouses = destinations.select(destination).values()
    commanders = filter_commander_cards(card_database.read_as_stored("oracle_cards"))
    responses = raw.read("lookup_responses")
    load_id = enrichment.compute_load_id(responses)

    with_lookups = materialize(enrichment.attach_lookups(commanders, responses))
    incomplete = enrichment.find_incomplete_commanders(with_lookups)
    incomplete_count = incomplete.count()
    if strict and incomplete_count:
        raise IncompleteEnrichmentError(
            _format_incomplete_error(incomplete, incomplete_count)
        )

    parents = enrichment.build_parent_rows(with_lookups, load_id)
    # Commit child rows before parents so readers never see a new commander without its lists.
    written_tables = overwrite_in_warehouses(
        warehouses,
        commanders_set_aside=incomplete,
        commander_lists=enrichment.build_child_rows(parents),
        commanders=parents,
    )
    enriched_count = written_tables["commanders"].count()
    log.info(
        "Load %s: %d commanders enriched, %d set aside",
        load_id,
        enriched_count,
        incomplete_count,
    )
    return EnrichmentReport(load_id, enriched_count, incomplete_count)


def replace_lists(
    card_database: Database, raw: Database, warehouse: Warehouse
) -> DataFrame:
    """Overwrite only `commander_lists`, including available lists for incomplete commanders."""
    fields = get_list_fields(raw.read("list_types"))
    commanders = filter_commander_cards(
        card_database.read_as_stored("oracle_cards"), "name"
    )
    with_lookups = enrichment.attach_lookups(
        commanders, raw.read("lookup_responses"), fields
    )
    return warehouse.table("commander_lists").replace(
        enrichment.build_child_rows(with_lookups, fields)
    )


def merge_lists(
    commanders: DataFrame, raw: Database, warehouse: Warehouse
) -> DataFrame:
    """Upsert the latest run's lists into `commander_lists`, even if that run is incomplete."""
    table = warehouse.table("commander_lists")
    responses, list_types = raw.read_all("lookup_responses", "list_types")
    merged = enrichment.upsert_lists(
        table.read(), commanders, responses, get_list_fields(list_types)
    )
    return table.replace(merged)


def plan_resumption(
    card_database: Database, raw: Database, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the `owed_lookups` table with the latest run's pending lookups."""
    responses, list_types = raw.read_all("lookup_responses", "list_types")
    cards = card_database.read_as_stored("oracle_cards")
    pending_lookups = owed_lookups(cards, responses, get_required_fields(list_types))
    return warehouse.table("owed_lookups").replace(pending_lookups)


def _format_incomplete_error(incomplete: DataFrame, total: int) -> str:
    examples = incomplete.orderBy("oracle_id").take(_MAX_ERROR_EXAMPLES)
    details = "; ".join(
        f"{row.name!r} lacks {', '.join(row.missing_fields)}" for row in examples
    )
    return f"{total} commanders are incomplete, for example: {details}"
