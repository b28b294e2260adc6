-- uses: recommendations
SELECT commander_oracle_id, card_name, count(*) AS recommendations,
       array_to_string(
           [x.kind
            FOR x IN list_sort(list(DISTINCT {'at': priority, 'kind': recommendation_type}))],
           ','
       ) AS lists,
       min(synergy_score) AS min_synergy, max(synergy_score) AS max_synergy,
       min(num_decks) AS min_num_decks, max(num_decks) AS max_num_decks,
       min(potential_decks) AS min_potential_decks, max(potential_decks) AS max_potential_decks
FROM recommendations
WHERE card_name IS NOT NULL
GROUP BY commander_oracle_id, card_name
HAVING count(DISTINCT synergy_score) > 1 OR count(DISTINCT num_decks) > 1
    OR count(DISTINCT potential_decks) > 1
