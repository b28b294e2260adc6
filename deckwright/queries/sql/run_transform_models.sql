-- uses: best_entries
SELECT model, layer, if(layer = 'marts', 'table', 'view') AS materialized, row_count
FROM (
    SELECT 'stg_oracle_cards' AS model, 'staging' AS layer, count(DISTINCT oracle_id) AS row_count
    FROM oracle_cards
    UNION ALL
    SELECT 'stg_commanders', 'staging', count(*) FROM commanders
    UNION ALL
    SELECT 'stg_commander_' || field, 'staging', count(parent_id)
    FROM list_types LEFT JOIN commander_lists USING (field, header) GROUP BY field
    UNION ALL
    SELECT 'int_commander_card_recommendations', 'intermediate', count(*) FROM recommendations
    UNION ALL
    SELECT 'card_recommendations', 'marts', count(*) FROM best_entries
    UNION ALL
    SELECT 'commander_recommendations', 'marts', count(DISTINCT (oracle_id, name)) FROM commanders
)
