-- uses: recommendations
WITH key_cards AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (
        SELECT DISTINCT commander_oracle_id AS id, card_name FROM recommendations
        WHERE recommendation_type = 'high_synergy' AND card_name IS NOT NULL
    )
)
SELECT a.id, b.id AS other_id, a.size, b.size AS other_size, count(*) AS shared_cards
FROM key_cards a JOIN key_cards b ON a.card_name = b.card_name AND a.id <> b.id
GROUP BY ALL
