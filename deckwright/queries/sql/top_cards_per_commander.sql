-- uses: best_entries
SELECT commander_oracle_id,
       row_number() OVER (
           PARTITION BY commander_oracle_id ORDER BY synergy_score DESC, card_name
       )::INT AS place,
       card_name, synergy_score, inclusion_rate, recommendation_type
FROM best_entries
WHERE card_name IS NOT NULL AND synergy_score > 0
QUALIFY place <= 20
