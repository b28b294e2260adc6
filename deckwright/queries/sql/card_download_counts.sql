-- uses: documents
SELECT download_uri, min(exported_at) AS exported_at, count(*) AS documents, count(doc) AS readable,
       count(*) FILTER (d.eligible) AS eligible,
       count(*) FILTER (kept) AS cards,
       count(*) FILTER (kept AND leads) AS commanders
FROM (
    SELECT *, eligible
              AND line_id = max(line_id) OVER (PARTITION BY download_uri, oracle_id, eligible)
                  AS kept
    FROM documents
) d
GROUP BY download_uri
