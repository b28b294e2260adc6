-- uses: cards, newest_good
SELECT oracle_id, name,
       body ->> 'name' AS commander_data__name,
       body ->> 'sanitized' AS commander_data__sanitized,
       (body ->> 'num_decks')::BIGINT AS commander_data__num_decks,
       (body ->> 'rank')::BIGINT AS commander_data__rank,
       (body ->> '$.deck_price.low')::DOUBLE AS commander_data__deck_price__low,
       (body ->> '$.deck_price.median')::DOUBLE AS commander_data__deck_price__median,
       (body ->> '$.type_counts.creature')::BIGINT AS commander_data__type_counts__creature,
       (body ->> '$.type_counts.land')::BIGINT AS commander_data__type_counts__land
FROM cards LEFT JOIN newest_good ON commander_name = name AND lookup = 'get_commander_data'
WHERE card_details.commander
