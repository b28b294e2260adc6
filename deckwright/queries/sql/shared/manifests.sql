SELECT manifest_id, fetched_at, doc, items, position - 1 AS item_index,
       items[position] ->> 'download_uri' AS download_uri
FROM (
    SELECT *, (doc -> 'data')::JSON[] AS items,
           list_position([item ->> 'name' FOR item IN items], 'Oracle Cards') AS position
    FROM (
        SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
        FROM bulk_manifests
    )
)
