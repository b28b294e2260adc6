-- uses: cards, fields, responses
SELECT commander_name, lookup, count(*) FILTER (in_run) AS attempts_made,
       CASE WHEN attempts_made = 0 THEN 'not_started'
            WHEN attempts_made < 3 THEN 'retry'
            ELSE 'exhausted' END AS state,
       last(response_id ORDER BY requested_at, response_id) FILTER (good AND NOT in_run)
           AS fallback_response_id
FROM (
    SELECT DISTINCT name AS commander_name, unnest((SELECT list(lookup) FROM fields)) AS lookup
    FROM cards WHERE card_details.commander AND name IS NOT NULL
)
LEFT JOIN (
    SELECT *, run_id = max(run_id) OVER () AS in_run FROM responses
) USING (commander_name, lookup)
GROUP BY commander_name, lookup HAVING count(*) FILTER (good AND in_run) = 0
