-- uses: recommendations
SELECT DISTINCT ON (commander_oracle_id, card_name) *
FROM recommendations
ORDER BY synergy_score DESC NULLS LAST, priority, list_idx, parent_id
