"""End-to-end pipeline from raw manifests, documents and responses to both marts."""

from dataclasses import dataclass

from deckwright.jobs.cards import CardLoadReport, load_cards
from deckwright.jobs.enrichment import EnrichmentReport, enrich
from deckwright.jobs.models import Model, run_models
from deckwright.sources.database import Database
from deckwright.sources.warehouse import Destinations


@dataclass(frozen=True)
class RefreshReport:
    """Results of each pipeline stage."""

    cards: CardLoadReport
    enrichment: EnrichmentReport
    models: list[Model]


def refresh(
    raw: Database,
    destinations: Destinations,
    destination: str = "local",
    strict: bool = False,
) -> RefreshReport:
    """Run the card load, enrichment and models in order, each reading the upstream output.

    The marts are built in the local warehouse unless the destination is cloud only. If a stage
    fails, downstream stages are skipped and their tables are left unchanged.
    """
    primary_warehouse = destinations.home(destination)
    card_database = primary_warehouse.database("cards")
    enrichment_database = primary_warehouse.database("enrichment")
    card_report = load_cards(raw, destinations, destination)
    enrichment_report = enrich(card_database, raw, destinations, destination, strict)
    models = run_models(
        card_database, enrichment_database, raw.read("list_types"), primary_warehouse
    )
    return RefreshReport(card_report, enrichment_report, models)
