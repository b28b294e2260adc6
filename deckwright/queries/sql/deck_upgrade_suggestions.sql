-- uses: headers, holdings, scores_by_name
SELECT deck_id,
       row_number() OVER (
           PARTITION BY deck_id ORDER BY synergy_score DESC, card_name
       )::INT AS place,
       commander_name, card_name, synergy_score
FROM headers
JOIN scores_by_name USING (commander_name)
ANTI JOIN holdings USING (deck_id, card_name)
WHERE synergy_score > 0 AND card_name <> commander_name
QUALIFY place <= 5
