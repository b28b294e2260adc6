-- uses: cards, fields, responses
SELECT oracle_id, field, name, attempts,
       CASE WHEN attempts = 0 THEN 'never_requested'
            WHEN last_status IS NULL THEN 'timeout'
            WHEN last_status = 200 THEN 'bad_body'
            ELSE 'http_error' END AS reason,
       last_status
FROM (
    SELECT oracle_id, field, name, count(response_id) AS attempts,
           last(http_status ORDER BY requested_at, response_id) AS last_status
    FROM (SELECT *, unnest((SELECT list(field) FROM fields)) AS field FROM cards)
    LEFT JOIN responses ON commander_name = name AND lookup = 'get_' || field
    WHERE card_details.commander
    GROUP BY ALL HAVING count(*) FILTER (good) = 0
)
