-- uses: headers, holdings, recommendations
WITH wanted AS (
    SELECT *, count(*) OVER (PARTITION BY commander_name) AS key_cards
    FROM (
        SELECT DISTINCT commander_name, card_name FROM recommendations
        WHERE recommendation_type = 'high_synergy' AND card_name IS NOT NULL
    )
), owned AS (
    SELECT DISTINCT owner_id, card_name FROM headers JOIN holdings USING (deck_id)
    WHERE owner_id IS NOT NULL
)
SELECT owner_id,
       row_number() OVER (
           PARTITION BY owner_id ORDER BY count(*) DESC, key_cards, commander_name
       )::INT AS place,
       commander_name, count(*) AS owned_cards, key_cards
FROM owned JOIN wanted USING (card_name) ANTI JOIN headers USING (owner_id, commander_name)
GROUP BY owner_id, commander_name, key_cards
QUALIFY place <= 3
