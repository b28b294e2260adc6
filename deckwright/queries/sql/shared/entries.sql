-- uses: sections
SELECT response_id, field, header, list_idx,
       item ->> 'name' AS name,
       item ->> 'sanitized' AS sanitized,
       (item ->> 'num_decks')::BIGINT AS num_decks,
       (item ->> 'potential_decks')::BIGINT AS potential_decks,
       (item ->> 'synergy')::DOUBLE AS synergy,
       (item ->> 'cmc')::DOUBLE AS cmc,
       item ->> 'type_line' AS type_line
FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS list_idx FROM sections)
