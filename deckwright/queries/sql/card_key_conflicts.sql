SELECT kind, key_value, count(*) AS row_count, count(DISTINCT oracle_id) AS id_count,
       min(oracle_id) AS first_id
FROM (
    SELECT 'repeated_card' AS kind, oracle_id AS key_value, oracle_id FROM oracle_cards
    UNION ALL SELECT 'repeated_commander', oracle_id, oracle_id FROM commanders
    UNION ALL SELECT 'shared_name', name, oracle_id FROM oracle_cards WHERE name IS NOT NULL
)
GROUP BY kind, key_value
HAVING if(kind = 'shared_name', id_count, row_count) > 1
