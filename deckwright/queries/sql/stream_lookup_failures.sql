-- uses: responses
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status NOT IN (200, 429)) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT good) AS bad_bodies,
       count(*) FILTER (NOT good) / count(*) AS failure_rate
FROM responses
GROUP BY hour_start
