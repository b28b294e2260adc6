-- uses: commander_mart, card_mart
SELECT oracle_id, commander_name,
       row_number() OVER (ORDER BY edhrec_rank NULLS LAST, oracle_id, commander_name) AS place,
       mana_cost, type_line, edhrec_rank, num_recommended_cards, num_high_synergy_cards,
       avg_synergy_score, best_card, best_synergy_score
FROM commander_mart
LEFT JOIN (
    SELECT DISTINCT ON (commander_oracle_id)
           commander_oracle_id, card_name AS best_card, synergy_score AS best_synergy_score
    FROM card_mart WHERE card_name IS NOT NULL AND synergy_score > 0
    ORDER BY synergy_score DESC, card_name
) ON commander_oracle_id = oracle_id
WHERE regexp_matches(mana_cost, '\{[^}]*[WUB][^}]*\}')
  AND NOT regexp_matches(mana_cost, '\{[^}]*[RG][^}]*\}')
  AND contains(type_line, 'Mothkin')
