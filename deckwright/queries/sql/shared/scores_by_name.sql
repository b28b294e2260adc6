-- uses: recommendations
SELECT commander_name, card_name, max(synergy_score) AS synergy_score
FROM recommendations
WHERE card_name IS NOT NULL AND synergy_score IS NOT NULL
GROUP BY ALL
