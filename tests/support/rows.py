"""Source table row factories with valid defaults, so tests specify only the relevant fields."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deckwright.sources.list_types import STANDARD_LISTS
from deckwright.sources.schemas import ENRICHMENT_FIELDS, SOURCE_SCHEMAS

DOWNLOAD_URI = "https://bulk.example/cards-1.json"


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after midnight UTC on Monday, 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_manifest(manifest_id: int, uri: str = DOWNLOAD_URI, **columns) -> dict:
    body = json.dumps({"data": [{"name": "Oracle Cards", "download_uri": uri}]})
    return {
        "manifest_id": manifest_id,
        "fetched_at": at(manifest_id),
        "body": body,
        **columns,
    }


def make_card(
    oracle_id: str, name: str | None, leads: bool | None = False, **columns
) -> dict:
    return {
        "oracle_id": oracle_id,
        "name": name,
        "card_details": {"commander": leads},
        **columns,
    }


def make_document(line_id: int, card_fields: dict, **columns) -> dict:
    """Build a document row for a legal paper card, unless overridden by `card_fields`."""
    eligibility_fields = {"legalities": {"commander": "legal"}, "games": ["paper"]}
    defaults = {"download_uri": DOWNLOAD_URI, "exported_at": at(0)}
    body = json.dumps(eligibility_fields | card_fields, default=str)
    return {"line_id": line_id, "body": body, **defaults, **columns}


def make_response(
    response_id: int, commander: str, field: str, sections: dict, **columns
) -> dict:
    return {
        "response_id": response_id,
        "run_id": 1,
        "commander_name": commander,
        "lookup": f"get_{field}",
        "attempt": 1,
        "requested_at": at(response_id / 60),
        "http_status": 200,
        "body": json.dumps(sections),
        **columns,
    }


def make_successful_responses(
    first_id: int, commander: str, **sections: dict
) -> list[dict]:
    """Build a successful response for each lookup; bodies are empty unless given by field name."""
    return [
        make_response(first_id + offset, commander, field, sections.get(field, {}))
        for offset, field in enumerate(ENRICHMENT_FIELDS)
    ]


def make_commander(row_id: str, oracle_id: str, name: str) -> dict:
    return {"row_id": row_id, "oracle_id": oracle_id, "name": name, "load_id": "load"}


def make_list_row(
    parent_id: str, recommendation_type: str, list_idx: int, **entry
) -> dict:
    (list_type,) = (
        kind
        for kind in STANDARD_LISTS
        if kind.recommendation_type == recommendation_type
    )
    position = {
        "field": list_type.field,
        "header": list_type.header,
        "list_idx": list_idx,
    }
    return {"parent_id": parent_id, **position, **entry}


def make_deck(deck_id: int, commander_name: str | None, **columns) -> dict:
    timestamps = {"saved_at": at(0), "received_at": at(1)}
    return {
        "deck_id": deck_id,
        "commander_name": commander_name,
        **timestamps,
        **columns,
    }


def make_deck_lines(
    deck_id: int, commander_name: str | None, card_names: Iterable
) -> list[dict]:
    base_row = {"deck_id": deck_id, "commander_name": commander_name, "quantity": 1}
    return [{**base_row, "card_name": name} for name in card_names]


def make_swap(
    swap_id: int, deck_id: int, removed: str | None, added: str | None
) -> dict:
    return {
        "swap_id": swap_id,
        "deck_id": deck_id,
        "removed_card": removed,
        "added_card": added,
    }


def append_parquet_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append `rows` to a source table as a single Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        rows, to_arrow_schema(SOURCE_SCHEMAS[table_name])
    )
    # Write and then rename, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_source_tables(folder: Path | str, **tables: list[dict]) -> str:
    """Write each source table as two files; omitted tables are empty or use default rows."""
    default_tables = {
        "list_types": [list_type._asdict() for list_type in STANDARD_LISTS],
        "bulk_manifests": [make_manifest(1)],
    }
    for name in SOURCE_SCHEMAS:
        rows = tables.get(name, default_tables.get(name, []))
        append_parquet_file(folder, name, rows[::2])
        append_parquet_file(folder, name, rows[1::2])
    return str(folder)
