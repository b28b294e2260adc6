-- uses: responses
WITH tries AS (
    SELECT run_id, commander_name, lookup, attempt, min(epoch_us(requested_at)) AS instant,
           bool_or(good) AS good
    FROM responses GROUP BY ALL
), retries AS (
    SELECT retry.run_id, retry.attempt, retry.good, earlier.good AS followed_success,
           (retry.instant - earlier.instant) / 1e6 AS wait
    FROM tries retry
    LEFT JOIN tries earlier
        ON earlier.run_id = retry.run_id AND earlier.commander_name = retry.commander_name
        AND earlier.lookup = retry.lookup AND earlier.attempt = retry.attempt - 1
    WHERE retry.attempt > 1
)
SELECT run_id, attempt, count(*) AS retries, count(*) FILTER (good) AS succeeded,
       count(*) FILTER (followed_success) AS needless,
       count(*) FILTER (wait < pow(2, attempt - 2)) AS too_early,
       min(wait) AS shortest_wait, max(wait) AS longest_wait
FROM retries
GROUP BY ALL
