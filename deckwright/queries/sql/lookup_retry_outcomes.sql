-- uses: responses
SELECT run_id, lookup, count(*) AS calls, sum(tries)::BIGINT AS attempts,
       count(*) FILTER (good_at_once > 0) AS first_try,
       count(*) FILTER (good_at_once = 0 AND good_tries > 0) AS recovered,
       count(*) FILTER (good_tries = 0) AS failed,
       count(*) FILTER (tries > 3) AS over_limit
FROM (
    SELECT run_id, lookup, commander_name, count(*) AS tries, count(*) FILTER (good) AS good_tries,
           count(*) FILTER (good AND attempt = 1) AS good_at_once
    FROM responses GROUP BY ALL
)
GROUP BY ALL
