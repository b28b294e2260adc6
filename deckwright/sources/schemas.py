"""Explicit schemas for all source tables and JSON bodies.

Schemas are never inferred, so a key missing from every document becomes a null column, and a list
that is empty for every commander produces zero rows rather than a missing table.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


# The 36 card document fields stored in the card table, in column order.
CARD_FIELDS: dict[str, DataType] = {
    "oracle_id": STRING,
    "name": STRING,
    "scryfall_id": STRING,
    "lang": STRING,
    "released_at": DATE,
    "uri": STRING,
    "scryfall_uri": STRING,
    "mana_cost": STRING,
    "cmc": DOUBLE,
    "type_line": STRING,
    "oracle_text": STRING,
    "power": STRING,
    "toughness": STRING,
    "reserved": BOOLEAN,
    "game_changer": BOOLEAN,
    "foil": BOOLEAN,
    "nonfoil": BOOLEAN,
    "oversized": BOOLEAN,
    "promo": BOOLEAN,
    "reprint": BOOLEAN,
    "variation": BOOLEAN,
    "set_id": STRING,
    "set": STRING,
    "set_name": STRING,
    "set_type": STRING,
    "set_uri": STRING,
    "set_search_uri": STRING,
    "scryfall_set_uri": STRING,
    "rulings_uri": STRING,
    "prints_search_uri": STRING,
    "collector_number": STRING,
    "digital": BOOLEAN,
    "rarity": STRING,
    "artist": STRING,
    "story_spotlight": BOOLEAN,
    "edhrec_rank": BIGINT,
}

# The 13 fields that enrichment adds to a commander: its statistics, followed by 12 lists. Each is
# populated by the provider lookup named `get_<field>`.
STATISTICS_FIELD = "commander_data"
LIST_FIELDS = (
    "new_cards",
    "high_synergy_cards",
    "top_cards",
    "top_creatures",
    "top_instants",
    "top_sorceries",
    "top_enchantments",
    "top_artifacts",
    "top_mana_artifacts",
    "top_planeswalkers",
    "top_utility_lands",
    "top_lands",
)
ENRICHMENT_FIELDS = (STATISTICS_FIELD, *LIST_FIELDS)

# Fields of a recommendation list entry.
ENTRY_FIELDS: dict[str, DataType] = {
    "name": STRING,
    "sanitized": STRING,
    "num_decks": BIGINT,
    "potential_decks": BIGINT,
    "synergy": DOUBLE,
    "cmc": DOUBLE,
    "type_line": STRING,
}

# Composite key of a child row: commander, list and position within the list.
ENTRY_KEY = ("parent_id", "field", "header", "list_idx")

CARD_DETAILS_SCHEMA = struct(commander=BOOLEAN)

MANIFEST_BODY_SCHEMA = struct(data=ArrayType(struct(name=STRING, download_uri=STRING)))

# In raw documents, the printing's `scryfall_id` is named `id` and the release date is a string.
CARD_BODY_SCHEMA = struct(
    **{
        key: dtype
        for key, dtype in CARD_FIELDS.items()
        if key not in ("scryfall_id", "released_at")
    },
    id=STRING,
    released_at=STRING,
    card_details=CARD_DETAILS_SCHEMA,
    legalities=struct(commander=STRING),
    games=ArrayType(STRING),
)

STATISTICS_BODY_SCHEMA = struct(
    name=STRING,
    sanitized=STRING,
    num_decks=BIGINT,
    rank=BIGINT,
    deck_price=struct(low=DOUBLE, median=DOUBLE),
    type_counts=struct(creature=BIGINT, land=BIGINT),
)

# Maps each section header to its entries.
LIST_BODY_SCHEMA = MapType(STRING, ArrayType(struct(**ENTRY_FIELDS)))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "bulk_manifests": struct(manifest_id=BIGINT, fetched_at=TIMESTAMP, body=STRING),
    "card_documents": struct(
        line_id=BIGINT, download_uri=STRING, exported_at=TIMESTAMP, body=STRING
    ),
    "oracle_cards": struct(**CARD_FIELDS, card_details=CARD_DETAILS_SCHEMA),
    "lookup_responses": struct(
        response_id=BIGINT,
        run_id=BIGINT,
        commander_name=STRING,
        lookup=STRING,
        attempt=INT,
        requested_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "commanders": struct(row_id=STRING, oracle_id=STRING, name=STRING, load_id=STRING),
    "commander_lists": struct(
        parent_id=STRING, field=STRING, header=STRING, list_idx=BIGINT, **ENTRY_FIELDS
    ),
    "list_types": struct(
        priority=BIGINT, field=STRING, header=STRING, recommendation_type=STRING
    ),
    "decks": struct(
        deck_id=BIGINT,
        owner_id=BIGINT,
        commander_name=STRING,
        title=STRING,
        theme=STRING,
        saved_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "deck_cards": struct(
        deck_id=BIGINT, commander_name=STRING, card_name=STRING, quantity=INT
    ),
    "card_swaps": struct(
        swap_id=BIGINT,
        deck_id=BIGINT,
        removed_card=STRING,
        added_card=STRING,
        swapped_at=TIMESTAMP,
    ),
}
