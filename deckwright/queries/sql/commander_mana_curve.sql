-- uses: cards_by_name
WITH lines AS (
    SELECT commander_name, deck_id, card_name, greatest(coalesce(max(quantity), 1), 1) AS amount
    FROM deck_cards WHERE commander_name IS NOT NULL AND card_name IS NOT NULL GROUP BY ALL
)
SELECT commander_name, least(greatest(floor(cmc), 0), 7)::INT AS cost,
       sum(amount)::BIGINT AS copies,
       decks, sum(amount) / decks AS copies_per_deck
FROM lines
JOIN (SELECT commander_name, count(DISTINCT deck_id) AS decks FROM lines GROUP BY ALL)
    USING (commander_name)
JOIN cards_by_name ON name = card_name
WHERE cmc IS NOT NULL AND NOT contains(split_part(coalesce(type_line, ''), ' // ', 1), 'Land')
GROUP BY commander_name, cost, decks
