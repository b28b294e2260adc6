SELECT line_id, download_uri, exported_at, doc,
       doc ->> 'oracle_id' AS oracle_id,
       doc ->> 'name' AS name,
       doc ->> '$.legalities.commander' AS legality,
       (doc -> 'games')::VARCHAR[] AS games,
       coalesce((doc ->> '$.card_details.commander') = 'true', false) AS leads,
       coalesce(oracle_id IS NOT NULL AND legality = 'legal'
                AND list_contains(games, 'paper'), false)
           AS eligible
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM card_documents
)
