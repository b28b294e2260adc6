-- uses: loaded_cards
SELECT * EXCLUDE (leads) FROM loaded_cards
