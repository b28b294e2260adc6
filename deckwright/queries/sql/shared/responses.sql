SELECT * REPLACE (CASE WHEN good THEN body END AS body)
FROM (
    SELECT DISTINCT *,
           coalesce(http_status = 200 AND json_valid(body)
                    AND regexp_matches(body, '^\s*\{'), false)
               AS good
    FROM lookup_responses
)
