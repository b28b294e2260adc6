-- uses: loaded_cards, fields, newest_good, entries
SELECT oracle_id, name AS commander_name, mana_cost, cmc, type_line, oracle_text, rarity,
       edhrec_rank, set_name, summary.*
FROM loaded_cards card,
LATERAL (
    SELECT count(DISTINCT e.name) AS num_recommended_cards,
           count(DISTINCT e.name) FILTER (recommendation_type = 'high_synergy')
               AS num_high_synergy_cards,
           round(round(avg(synergy) * 10000, 9)) / 10000 AS avg_synergy_score
    FROM newest_good r JOIN entries e USING (response_id) JOIN list_types USING (field, header)
    WHERE r.commander_name = card.name
) summary
WHERE leads AND name IN (
    SELECT commander_name FROM newest_good JOIN fields USING (lookup)
    GROUP BY commander_name HAVING count(*) = 13
)
