WITH cards AS (
    SELECT * EXCLUDE (card_details), card_details.commander AS "card_details.commander"
    FROM oracle_cards
), profiles AS (
    SELECT 'oracle_cards' AS table_name, *
    FROM (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*)),
                'different': count(DISTINCT COLUMNS(*)), 'longest': max(length(COLUMNS(*)::TEXT))}
        FROM cards
    ) UNPIVOT (p FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'commanders', *
    FROM (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*)),
                'different': count(DISTINCT COLUMNS(*)), 'longest': max(length(COLUMNS(*)::TEXT))}
        FROM commanders
    ) UNPIVOT (p FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'commander_lists', *
    FROM (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*)),
                'different': count(DISTINCT COLUMNS(*)), 'longest': max(length(COLUMNS(*)::TEXT))}
        FROM commander_lists
    ) UNPIVOT (p FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, replace(lower(p.kind), 'varchar', 'string') AS data_type,
       p.rows AS row_count, p.rows - p.filled AS null_count, p.different AS distinct_count,
       if(p.kind = 'VARCHAR', p.longest, NULL)::INT AS max_length
FROM profiles
