-- uses: headers, card_legality
SELECT deck_id,
       CASE WHEN headers.deck_id IS NULL THEN 'no_header'
            WHEN NOT EXISTS (FROM card_legality WHERE name = commander_name
                             AND legal AND card_details.commander)
                THEN 'bad_commander'
            WHEN coalesce(held, 0) = 0 THEN 'empty'
            WHEN unlisted > 0 THEN 'unlisted_cards'
            WHEN illegal > 0 THEN 'illegal_cards'
            ELSE 'ok' END AS status,
       coalesce(held, 0) AS cards, coalesce(unlisted, 0) AS unlisted_cards, first_unlisted,
       coalesce(illegal, 0) AS illegal_cards, first_illegal
FROM headers
FULL JOIN (
    SELECT deck_id, count(DISTINCT card_name) AS held,
           count(DISTINCT card_name) FILTER (name IS NULL) AS unlisted,
           min(card_name) FILTER (name IS NULL) AS first_unlisted,
           count(DISTINCT card_name) FILTER (NOT legal) AS illegal,
           min(card_name) FILTER (NOT legal) AS first_illegal
    FROM deck_cards
    LEFT JOIN (SELECT name, bool_or(legal) AS legal FROM card_legality GROUP BY name)
        ON name = card_name
    GROUP BY deck_id
) USING (deck_id)
