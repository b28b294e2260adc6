"""Resolve the card download URI from the fetched bulk manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.errors import NoDownloadError
from deckwright.functions.bodies import parse_json_object
from deckwright.sources.schemas import MANIFEST_BODY_SCHEMA

CARD_MANIFEST_ITEM = "Oracle Cards"


def evaluate_manifests(
    manifests: DataFrame, item_name: str = CARD_MANIFEST_ITEM
) -> DataFrame:
    """Return each manifest's first item named `item_name`, or the reason it has no download URI.

    `is_current` flags the latest valid manifest.
    """
    resolved = _resolve_manifests(manifests, item_name)
    current_id = _get_latest_valid_manifest(resolved).select("manifest_id").scalar()
    return resolved.drop("fetched_at").withColumn(
        "is_current", F.col("manifest_id").eqNullSafe(current_id)
    )


def get_current_download_uri(
    manifests: DataFrame, item_name: str = CARD_MANIFEST_ITEM
) -> str:
    """Return the latest valid manifest's download URI; raise `NoDownloadError` if none is valid."""
    latest = _get_latest_valid_manifest(
        _resolve_manifests(manifests, item_name)
    ).first()
    if latest is None:
        raise NoDownloadError(f"No fetched index names a download for {item_name!r}")
    return latest.download_uri


def _resolve_manifests(manifests: DataFrame, item_name: str) -> DataFrame:
    items = F.col("manifest.data")
    position = F.array_position(items["name"], item_name)
    item_index = F.when(position > 0, position - 1).cast("int")
    uri = F.get(items, item_index)["download_uri"]
    status = (
        F.when(F.col("manifest").isNull(), "unreadable")
        .when(items.isNull() | (F.size(items) == 0), "no_data")
        .when(item_index.isNull(), "no_match")
        .when(uri.isNull(), "no_uri")
        .otherwise("ok")
    )
    return manifests.withColumn(
        "manifest", parse_json_object(F.col("body"), MANIFEST_BODY_SCHEMA)
    ).select(
        "manifest_id",
        "fetched_at",
        status.alias("status"),
        item_index.alias("item_index"),
        uri.alias("download_uri"),
    )


def _get_latest_valid_manifest(resolved: DataFrame) -> DataFrame:
    valid = resolved.filter(F.col("status") == "ok")
    return valid.orderBy(F.desc("fetched_at"), F.desc("manifest_id")).limit(1)
