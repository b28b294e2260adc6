-- uses: cards, newest_good, entries
SELECT c.oracle_id, e.field, e.header, e.list_idx, t.recommendation_type,
       e.name, e.sanitized, e.num_decks, e.potential_decks, e.synergy, e.cmc, e.type_line
FROM cards c
JOIN newest_good r ON r.commander_name = c.name
JOIN entries e USING (response_id)
LEFT JOIN list_types t USING (field, header)
WHERE c.card_details.commander
