-- uses: loaded_cards, cards
WITH compared AS (
    SELECT oracle_id, before, after, coalesce(after, before) AS card,
           list_sort([
               key FOR key IN json_keys(after)
               IF key <> 'leads' AND (before ->> key) IS DISTINCT FROM (after ->> key)
           ]) AS changed
    FROM (SELECT oracle_id, to_json(cards) AS before FROM cards)
    FULL JOIN (SELECT oracle_id, to_json(loaded_cards) AS after FROM loaded_cards) USING (oracle_id)
)
SELECT oracle_id,
       CASE WHEN before IS NULL THEN 'insert'
            WHEN after IS NULL THEN 'delete'
            WHEN len(changed) > 0 THEN 'update'
            ELSE 'same' END AS action,
       CASE WHEN action = 'update' THEN array_to_string(changed, ',') END AS changed_fields,
       card ->> 'name' AS name,
       card ->> 'oracle_text' AS oracle_text,
       (card ->> 'edhrec_rank')::BIGINT AS edhrec_rank
FROM compared
