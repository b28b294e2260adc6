-- uses: newest_good, entries, cards_by_name
SELECT DISTINCT ON (commander_name, name)
       commander_name, name AS card_name, synergy AS synergy_score, num_decks, potential_decks,
       recommendation_type, rarity
FROM newest_good
JOIN entries USING (response_id)
JOIN list_types USING (field, header)
LEFT JOIN cards_by_name USING (name)
WHERE name IS NOT NULL
ORDER BY synergy DESC NULLS LAST, priority, list_idx
