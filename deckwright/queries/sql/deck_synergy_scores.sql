-- uses: headers, holdings, scores_by_name
SELECT deck_id, commander_name, count(card_name) AS cards, count(synergy_score) AS scored_cards,
       count(*) FILTER (synergy_score < 0) AS avoid_cards,
       coalesce(sum(synergy_score) FILTER (synergy_score > 0), 0) AS total_synergy,
       first(card_name ORDER BY synergy_score, card_name) FILTER (synergy_score < 0) AS cut_first
FROM headers
LEFT JOIN holdings USING (deck_id)
LEFT JOIN scores_by_name USING (commander_name, card_name)
GROUP BY deck_id, commander_name
