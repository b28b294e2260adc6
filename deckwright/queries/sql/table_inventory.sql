SELECT table_name, row_number() OVER (ORDER BY table_name)::INT AS place, * EXCLUDE (table_name)
FROM (
    SELECT table_name,
           CASE WHEN recommendation_type IS NULL THEN 'unexpected'
                WHEN count(parent_id) = 0 THEN 'missing'
                ELSE 'expected' END AS status,
           recommendation_type, count(parent_id) AS row_count,
           count(DISTINCT parent_id) AS parent_count
    FROM (SELECT *, 'commanders__' || field || '__' || header AS table_name FROM commander_lists)
    FULL JOIN (SELECT *, 'commanders__' || field || '__' || header AS table_name FROM list_types)
        USING (table_name)
    GROUP BY table_name, recommendation_type
    UNION ALL
    SELECT 'commanders', 'expected', NULL, count(*), NULL FROM commanders
)
