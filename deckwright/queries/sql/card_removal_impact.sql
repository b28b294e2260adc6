-- uses: manifests, documents, cards, recommendations
WITH download AS (
    SELECT * FROM documents
    WHERE download_uri = (
        SELECT download_uri FROM manifests WHERE download_uri IS NOT NULL
        ORDER BY fetched_at DESC, manifest_id DESC LIMIT 1
    )
), last_documents AS (
    SELECT DISTINCT ON (oracle_id) oracle_id, line_id, legality, games
    FROM download ORDER BY line_id DESC
)
SELECT oracle_id, name,
       CASE WHEN line_id IS NULL THEN 'not_in_download'
            WHEN legality IS NULL THEN 'no_legality'
            WHEN legality <> 'legal' THEN 'not_legal'
            WHEN games IS NULL THEN 'no_games'
            ELSE 'not_paper' END AS reason,
       (SELECT count(DISTINCT commander_oracle_id) FROM recommendations WHERE card_name = name)
           AS recommended_by,
       (SELECT count(DISTINCT deck_id) FROM deck_cards WHERE card_name = name) AS decks_holding,
       (SELECT count(DISTINCT deck_id) FROM decks WHERE commander_name = name) AS decks_led
FROM cards LEFT JOIN last_documents USING (oracle_id)
WHERE oracle_id NOT IN (SELECT oracle_id FROM download WHERE eligible)
