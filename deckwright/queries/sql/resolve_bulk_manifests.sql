-- uses: manifests
SELECT manifest_id,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN coalesce(len(items), 0) = 0 THEN 'no_data'
            WHEN item_index IS NULL THEN 'no_match'
            WHEN download_uri IS NULL THEN 'no_uri'
            ELSE 'ok' END AS status,
       item_index::INT AS item_index, download_uri,
       manifest_id IS NOT DISTINCT FROM (
           SELECT manifest_id FROM manifests WHERE download_uri IS NOT NULL
           ORDER BY fetched_at DESC, manifest_id DESC LIMIT 1
       ) AS is_current
FROM manifests
