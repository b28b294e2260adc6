-- uses: recommendations
SELECT commander_name, card_name, num_decks / potential_decks AS published_rate, observed_decks,
       coalesce(holding, 0) AS observed_holding, observed_holding / observed_decks AS observed_rate,
       observed_rate - published_rate AS gap
FROM (
    SELECT DISTINCT ON (commander_name, card_name) * FROM recommendations
    WHERE card_name IS NOT NULL AND inclusion_rate IS NOT NULL
    ORDER BY priority, list_idx, parent_id
)
JOIN (
    SELECT commander_name, count(DISTINCT deck_id) AS observed_decks FROM deck_cards GROUP BY ALL
) USING (commander_name)
LEFT JOIN (
    SELECT commander_name, card_name, count(DISTINCT deck_id) AS holding
    FROM deck_cards GROUP BY ALL
) USING (commander_name, card_name)
