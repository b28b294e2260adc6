-- uses: documents
SELECT line_id, download_uri, oracle_id, name,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN oracle_id IS NULL THEN 'no_oracle_id'
            WHEN legality IS NULL THEN 'no_legality'
            WHEN legality <> 'legal' THEN 'not_legal'
            WHEN games IS NULL THEN 'no_games'
            WHEN NOT eligible THEN 'not_paper'
            ELSE 'superseded' END AS reason
FROM documents
QUALIFY NOT eligible OR line_id < max(line_id) OVER (PARTITION BY download_uri, oracle_id, eligible)
