SELECT field, header,
       row_number() OVER (PARTITION BY field, header ORDER BY parent_id, list_idx)::INT AS place,
       * EXCLUDE (field, header)
FROM commander_lists
QUALIFY place <= 5
