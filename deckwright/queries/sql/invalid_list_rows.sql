SELECT * FROM (
    SELECT parent_id, field, header, list_idx,
           unnest([
               if(parent_id NOT IN (SELECT row_id FROM commanders), 'orphan', NULL),
               if(priority IS NULL, 'unknown_list', NULL),
               if(name IS NULL, 'no_name', NULL),
               if(num_decks IS NULL OR coalesce(potential_decks, 0) <= 0, 'no_rate', NULL),
               if(potential_decks > 0 AND (num_decks < 0 OR num_decks > potential_decks),
                  'rate_out_of_range', NULL),
               if(synergy IS NULL, 'no_synergy', NULL),
               if(name IS NOT NULL AND list_idx > first_idx, 'repeated_card', NULL)
           ]) AS fault,
           name, num_decks, potential_decks
    FROM (
        SELECT *, min(list_idx) OVER (PARTITION BY parent_id, field, header, name) AS first_idx
        FROM commander_lists LEFT JOIN list_types USING (field, header)
    )
)
WHERE fault IS NOT NULL
