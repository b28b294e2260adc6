-- uses: best_entries
SELECT card_name,
       row_number() OVER (
           PARTITION BY card_name ORDER BY synergy_score DESC, commander_oracle_id
       )::INT AS place,
       commander_oracle_id,
       (SELECT min(name) FROM commanders WHERE oracle_id = commander_oracle_id) AS commander_name,
       synergy_score, count(*) OVER (PARTITION BY card_name) AS commanders_total
FROM best_entries
WHERE card_name IS NOT NULL AND synergy_score IS NOT NULL
QUALIFY place <= 5
