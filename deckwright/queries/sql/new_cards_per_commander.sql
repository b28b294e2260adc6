-- uses: recommendations, cards_by_name
SELECT commander_oracle_id, card_name,
       row_number() OVER (
           PARTITION BY commander_oracle_id ORDER BY synergy_score DESC NULLS LAST, card_name
       )::INT AS place,
       synergy_score, inclusion_rate, released_at, set_name
FROM (
    SELECT DISTINCT ON (commander_oracle_id, card_name) * FROM recommendations
    WHERE recommendation_type = 'new_card' AND card_name IS NOT NULL
    ORDER BY synergy_score DESC NULLS LAST, list_idx, parent_id
)
LEFT JOIN cards_by_name ON name = card_name
