-- uses: card_mart
SELECT *, row_number() OVER (ORDER BY synergy_score DESC NULLS LAST, card_name) AS place
FROM card_mart
WHERE card_name IS NOT NULL AND commander_oracle_id = (
    SELECT min(oracle_id) FROM commanders WHERE name = 'Ysmerane, Keeper of Lanterns'
)
