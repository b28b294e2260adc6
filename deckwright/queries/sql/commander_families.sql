-- uses: key_card_overlaps
WITH RECURSIVE linked AS (
    SELECT id, other_id FROM key_card_overlaps WHERE shared_cards >= 4
), reach AS (
    SELECT oracle_id, oracle_id AS relative FROM commanders
    UNION
    SELECT oracle_id, other_id FROM reach JOIN linked ON id = relative
)
SELECT oracle_id, min(relative) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM linked WHERE id = oracle_id) AS links
FROM reach
GROUP BY oracle_id
