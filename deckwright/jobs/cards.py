"""Load the table of legal paper cards from download manifests and raw documents."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwright.plans.card_changes import (
    build_change_log,
    compare_cards,
    apply_card_changes,
)
from deckwright.plans.documents import card_table, parse_documents
from deckwright.plans.manifests import get_current_download_uri
from deckwright.session import materialize, new_run_folder
from deckwright.sources.card_files import (
    read_json_arrays,
    read_json_lines,
    write_json_lines,
)
from deckwright.sources.database import Database
from deckwright.sources.warehouse import (
    Destinations,
    Warehouse,
    overwrite_in_warehouses,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CardLoadReport:
    """Counts of documents read, rejected and loaded for one download."""

    download_uri: str
    read: int
    rejected: int
    kept: int


def load_cards(
    raw: Database, destinations: Destinations, destination: str = "both"
) -> CardLoadReport:
    """Overwrite the card table with the current download, first in the cloud and then locally.

    The download is staged as JSON files in the shared folder and parsed once for all
    destinations. Nothing is written if no manifest references a download.
    """
    warehouses = _get_warehouses_cloud_first(destinations, destination)
    uri, documents = get_current_documents(raw)
    landing_folder = new_run_folder(raw.spark, "download")
    read_count = write_json_lines(documents, landing_folder)
    return _replace_cards(
        read_json_lines(raw.spark, landing_folder), uri, read_count, warehouses
    )


def load_card_files(
    spark: SparkSession,
    folder: str,
    destinations: Destinations,
    destination: str = "both",
) -> CardLoadReport:
    """Load cards as `load_cards` does, but from the service's JSON array files in `folder`.

    Duplicate cards resolve to the last document, ordered by file name and then position.
    """
    warehouses = _get_warehouses_cloud_first(destinations, destination)
    documents = materialize(read_json_arrays(spark, folder))
    return _replace_cards(documents, folder, documents.count(), warehouses)


def upsert_cards(raw: Database, warehouse: Warehouse) -> DataFrame:
    """Upsert the current download into the warehouse's card table and return the change log.

    The change log is committed first. If the job stops between the two commits, the old card
    table is still in place, so the next run detects the same changes.
    """
    _, documents = get_current_documents(raw)
    existing_cards = warehouse.table("oracle_cards").read()
    comparison = materialize(
        compare_cards(existing_cards, card_table(parse_documents(documents)))
    )
    written_tables = warehouse.replace(
        card_changes=build_change_log(comparison),
        oracle_cards=apply_card_changes(comparison),
    )
    return written_tables["card_changes"]


def get_current_documents(raw: Database) -> tuple[str, DataFrame]:
    """Return the download URI and documents for the latest valid manifest."""
    uri = get_current_download_uri(raw.read("bulk_manifests"))
    return uri, raw.read("card_documents").filter(F.col("download_uri") == uri)


def _get_warehouses_cloud_first(
    destinations: Destinations, destination: str
) -> list[Warehouse]:
    return list(reversed(destinations.select(destination).values()))


def _replace_cards(
    documents: DataFrame, uri: str, read_count: int, warehouses: list[Warehouse]
) -> CardLoadReport:
    loaded_count = overwrite_in_warehouses(
        warehouses, oracle_cards=card_table(documents)
    )["oracle_cards"].count()
    log.info(
        "Loaded %s: %d documents read, %d rejected, %d kept",
        uri,
        read_count,
        read_count - loaded_count,
        loaded_count,
    )
    return CardLoadReport(uri, read_count, read_count - loaded_count, loaded_count)
