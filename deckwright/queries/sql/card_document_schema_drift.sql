-- uses: documents
WITH usable AS (
    SELECT download_uri, doc::JSON::MAP(VARCHAR, JSON) AS members FROM documents
    WHERE doc IS NOT NULL
)
SELECT download_uri, json_key, count(*) AS documents,
       count(*) FILTER (map_contains(members, json_key)) AS present,
       count(*) FILTER (
           map_contains(members, json_key)
               AND coalesce(json_type(members[json_key]), 'NULL') = 'NULL'
       ) AS null_values,
       present / count(*) AS present_share
FROM usable, (SELECT DISTINCT unnest(map_keys(members)) AS json_key FROM usable)
GROUP BY download_uri, json_key
