-- uses: manifests, documents
SELECT * RENAME (id AS scryfall_id)
FROM (
    SELECT card.* REPLACE (
               CASE WHEN regexp_full_match(card.released_at, '\d{4}-\d{2}-\d{2}')
                    THEN try_cast(card.released_at AS DATE) END AS released_at
           ),
           leads
    FROM (
        SELECT leads, from_json(doc, '{
            "oracle_id": "VARCHAR", "name": "VARCHAR", "id": "VARCHAR", "lang": "VARCHAR",
            "released_at": "VARCHAR", "uri": "VARCHAR", "scryfall_uri": "VARCHAR",
            "mana_cost": "VARCHAR", "cmc": "DOUBLE", "type_line": "VARCHAR",
            "oracle_text": "VARCHAR", "power": "VARCHAR", "toughness": "VARCHAR",
            "reserved": "BOOLEAN", "game_changer": "BOOLEAN", "foil": "BOOLEAN",
            "nonfoil": "BOOLEAN", "oversized": "BOOLEAN", "promo": "BOOLEAN",
            "reprint": "BOOLEAN", "variation": "BOOLEAN", "set_id": "VARCHAR", "set": "VARCHAR",
            "set_name": "VARCHAR", "set_type": "VARCHAR", "set_uri": "VARCHAR",
            "set_search_uri": "VARCHAR", "scryfall_set_uri": "VARCHAR", "rulings_uri": "VARCHAR",
            "prints_search_uri": "VARCHAR", "collector_number": "VARCHAR", "digital": "BOOLEAN",
            "rarity": "VARCHAR", "artist": "VARCHAR", "story_spotlight": "BOOLEAN",
            "edhrec_rank": "BIGINT"
        }') AS card
        FROM documents
        WHERE eligible AND download_uri = (
            SELECT download_uri FROM manifests WHERE download_uri IS NOT NULL
            ORDER BY fetched_at DESC, manifest_id DESC LIMIT 1
        )
        QUALIFY line_id = max(line_id) OVER (PARTITION BY oracle_id)
    )
)
