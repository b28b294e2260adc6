-- uses: documents
WITH sightings AS (
    SELECT oracle_id, exported_at, name, doc ->> 'oracle_text' AS oracle_text, legality
    FROM documents WHERE oracle_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY oracle_id, exported_at)
), starts AS (
    SELECT * FROM sightings
    QUALIFY [name, oracle_text, legality] IS DISTINCT FROM
            lag([name, oracle_text, legality]) OVER (PARTITION BY oracle_id ORDER BY exported_at)
)
SELECT oracle_id, (row_number() OVER timeline)::INT AS version, name, oracle_text, legality,
       exported_at AS valid_from, lead(exported_at) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY oracle_id ORDER BY exported_at)
