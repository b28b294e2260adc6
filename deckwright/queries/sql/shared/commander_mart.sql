-- uses: recommendations, cards
SELECT oracle_id, leader.name AS commander_name, mana_cost, cmc, type_line, oracle_text, rarity,
       edhrec_rank, set_name, summary.*
FROM (SELECT DISTINCT oracle_id, name FROM commanders) leader
LEFT JOIN cards USING (oracle_id),
LATERAL (
    SELECT count(DISTINCT card_name) AS num_recommended_cards,
           count(DISTINCT card_name) FILTER (recommendation_type = 'high_synergy')
               AS num_high_synergy_cards,
           round(round(avg(synergy_score) * 10000, 9)) / 10000 AS avg_synergy_score
    FROM recommendations WHERE commander_oracle_id = leader.oracle_id
) summary
