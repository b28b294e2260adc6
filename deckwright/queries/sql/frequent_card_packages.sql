-- uses: led_holdings
WITH RECURSIVE singles AS (
    SELECT commander_name, card_name, list(deck_id) AS holders, potential_decks
    FROM led_holdings
    JOIN (
        SELECT commander_name, count(DISTINCT deck_id) AS potential_decks FROM led_holdings
        GROUP BY ALL
    ) USING (commander_name)
    WHERE potential_decks >= 20
    GROUP BY commander_name, card_name, potential_decks HAVING 2 * count(*) >= potential_decks
), packages AS (
    SELECT commander_name, [card_name] AS cards, holders, potential_decks FROM singles
    UNION ALL
    SELECT p.commander_name, list_append(p.cards, s.card_name),
           list_intersect(p.holders, s.holders) AS remaining, p.potential_decks
    FROM packages p
    JOIN singles s ON s.commander_name = p.commander_name AND s.card_name > p.cards[-1]
    WHERE len(p.cards) < 4 AND 2 * len(remaining) >= p.potential_decks
)
SELECT commander_name, cards, len(cards)::INT AS size, len(holders) AS num_decks, potential_decks,
       len(holders) / potential_decks AS support
FROM packages
WHERE len(cards) >= 2
