-- uses: headers, holdings
WITH led AS (
    SELECT * FROM headers JOIN holdings USING (deck_id) WHERE commander_name IS NOT NULL
)
SELECT commander_name, card_name, count(*) AS num_decks, potential_decks,
       count(*) / potential_decks AS inclusion_rate
FROM led
JOIN (SELECT commander_name, count(DISTINCT deck_id) AS potential_decks FROM led GROUP BY ALL)
    USING (commander_name)
GROUP BY commander_name, card_name, potential_decks
