-- uses: commander_mart, card_mart, fresh_commander_mart, fresh_card_mart
SELECT mart, commander_oracle_id, name,
       CASE WHEN bool_and(fresh) THEN 'added' WHEN NOT bool_or(fresh) THEN 'dropped'
            ELSE 'rescored' END AS change,
       max(score) FILTER (NOT fresh) AS old_score, max(score) FILTER (fresh) AS new_score,
       max(rate) FILTER (NOT fresh) AS old_rate, max(rate) FILTER (fresh) AS new_rate,
       max(listed) FILTER (NOT fresh) AS old_cards, max(listed) FILTER (fresh) AS new_cards,
       max(high) FILTER (NOT fresh) AS old_high_synergy,
       max(high) FILTER (fresh) AS new_high_synergy
FROM (
    SELECT fresh, 'card_recommendations' AS mart, commander_oracle_id, card_name AS name,
           synergy_score AS score, inclusion_rate AS rate
    FROM (SELECT false AS fresh, * FROM card_mart
          UNION ALL BY NAME SELECT true AS fresh, * FROM fresh_card_mart)
    UNION ALL BY NAME
    SELECT fresh, 'commander_recommendations' AS mart, oracle_id AS commander_oracle_id,
           commander_name AS name, avg_synergy_score AS score, num_recommended_cards AS listed,
           num_high_synergy_cards AS high
    FROM (SELECT false AS fresh, * FROM commander_mart
          UNION ALL SELECT true, * FROM fresh_commander_mart)
)
GROUP BY mart, commander_oracle_id, name
HAVING count(*) = 1 OR count(DISTINCT (score, rate, listed, high)) = 2
