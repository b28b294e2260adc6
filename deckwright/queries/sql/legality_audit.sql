-- uses: documents, cards
SELECT oracle_id,
       CASE WHEN cards.oracle_id IS NULL THEN if(eligible, 'not_loaded', NULL)
            WHEN line_id IS NULL THEN 'no_document'
            WHEN legality IS DISTINCT FROM 'legal' THEN 'not_legal'
            WHEN NOT eligible THEN 'not_paper' END AS finding,
       if(cards.oracle_id IS NULL, latest.name, cards.name) AS name, legality, line_id
FROM cards
FULL JOIN (
    SELECT DISTINCT ON (oracle_id) * FROM documents WHERE oracle_id IS NOT NULL
    ORDER BY exported_at DESC, line_id DESC
) latest USING (oracle_id)
WHERE finding IS NOT NULL
