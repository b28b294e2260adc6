-- uses: led_holdings
SELECT *, (SELECT count(DISTINCT deck_id) FROM led_holdings) AS all_decks
FROM (SELECT commander_name, card_name, count(*) AS num_decks FROM led_holdings GROUP BY ALL)
JOIN (
    SELECT commander_name, count(DISTINCT deck_id) AS potential_decks FROM led_holdings GROUP BY ALL
) USING (commander_name)
JOIN (
    SELECT card_name, count(DISTINCT deck_id) AS card_decks FROM led_holdings GROUP BY ALL
) USING (card_name)
