-- uses: cards, headers, holdings
SELECT oracle_id, ((day - released_at) // 30)::INT AS period, name, released_at,
       count(*) AS decks_saved, count(card_name) AS decks_holding,
       count(card_name) / count(*) AS adoption
FROM cards
JOIN (SELECT deck_id, make_timestamp(epoch_us(saved_at))::DATE AS day FROM headers) saved
    ON day BETWEEN released_at AND released_at + 89
LEFT JOIN holdings ON holdings.deck_id = saved.deck_id AND card_name = name
WHERE name IS NOT NULL
GROUP BY ALL
