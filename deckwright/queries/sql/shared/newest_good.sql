-- uses: responses
SELECT * FROM responses WHERE good
QUALIFY row_number() OVER (
    PARTITION BY commander_name, lookup ORDER BY requested_at DESC, response_id DESC
) = 1
