SELECT unnest(['local', 'cloud']) AS destination, *
FROM (
    SELECT 'oracle_cards' AS table_name, count(DISTINCT oracle_id) AS row_count,
           count(DISTINCT oracle_id) AS key_count
    FROM oracle_cards
    UNION ALL
    SELECT 'commanders', count(*), count(DISTINCT oracle_id) FROM commanders
    UNION ALL
    SELECT 'commander_lists', count(*), count(DISTINCT parent_id) FROM commander_lists
)
