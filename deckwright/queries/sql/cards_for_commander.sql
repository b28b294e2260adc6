-- uses: recommendations, cards_by_name
SELECT commander_oracle_id, card_name,
       row_number() OVER (
           PARTITION BY commander_oracle_id ORDER BY synergy_score DESC NULLS LAST, card_name
       )::INT AS place,
       synergy_score,
       CASE sign(synergy_score) WHEN 1 THEN 'add' WHEN -1 THEN 'avoid' WHEN 0 THEN 'neutral' END
           AS verdict,
       recommendation_type, mana_cost, oracle_text
FROM (
    SELECT DISTINCT ON (commander_oracle_id, card_name) * FROM recommendations
    WHERE commander_name = 'Ysmerane, Keeper of Lanterns' AND card_name IS NOT NULL
    ORDER BY synergy_score DESC NULLS LAST, priority, list_idx, parent_id
)
LEFT JOIN cards_by_name ON name = card_name
