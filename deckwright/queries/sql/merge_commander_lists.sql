-- uses: entries
WITH fetched AS (
    SELECT row_id AS parent_id, field, response_id
    FROM responses
    JOIN list_types ON lookup = 'get_' || field
    JOIN commanders ON name = commander_name
    WHERE good AND run_id = (SELECT max(run_id) FROM responses)
    QUALIFY row_number() OVER (
        PARTITION BY row_id, field ORDER BY requested_at DESC, response_id DESC
    ) = 1
)
SELECT f.parent_id, e.* EXCLUDE (response_id), 'fresh' AS origin
FROM fetched f JOIN entries e USING (response_id)
UNION ALL BY NAME
SELECT *, 'stored' AS origin FROM commander_lists ANTI JOIN fetched USING (parent_id, field)
