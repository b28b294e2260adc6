-- uses: recommendations, cards
WITH folded AS (
    SELECT name,
           trim(regexp_replace(lower(nfc_normalize(split_part(name, ' // ', 1))),
                               ' +', ' ', 'g'), ' ')
               AS form
    FROM (SELECT name FROM cards UNION SELECT card_name FROM recommendations)
    WHERE name IS NOT NULL
), unmatched AS (
    SELECT card_name, count(*) AS recommendations, count(DISTINCT commander_oracle_id) AS commanders
    FROM recommendations ANTI JOIN cards ON name = card_name
    GROUP BY card_name
)
SELECT card_name, recommendations, commanders, count(oracle_id) AS candidates,
       min(oracle_id) AS suggested_oracle_id, arg_min(known.name, oracle_id) AS suggested_name
FROM unmatched
JOIN folded ON folded.name = card_name
LEFT JOIN (FROM cards JOIN folded USING (name)) known USING (form)
GROUP BY ALL
