SELECT field, 'get_' || field AS lookup
FROM (SELECT field FROM list_types UNION SELECT 'commander_data')
