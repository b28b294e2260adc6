-- uses: responses, fields
SELECT run_id, commander_name, sum(tries)::BIGINT AS responses, count(good_at)::INT AS good_lookups,
       count(good_at) = 13 AS is_complete, min(first_at) AS started_at,
       if(count(good_at) = 13, max(good_at), NULL) AS completed_at
FROM (
    SELECT run_id, commander_name, lookup, count(*) AS tries, min(requested_at) AS first_at,
           min(requested_at) FILTER (good) AS good_at
    FROM responses JOIN fields USING (lookup) GROUP BY ALL
)
GROUP BY run_id, commander_name
