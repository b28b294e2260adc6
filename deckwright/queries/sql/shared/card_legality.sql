-- uses: documents, cards
SELECT cards.*, coalesce(eligible, false) AS legal
FROM cards
LEFT JOIN (
    SELECT DISTINCT ON (oracle_id) oracle_id, eligible FROM documents
    ORDER BY exported_at DESC, line_id DESC
) USING (oracle_id)
