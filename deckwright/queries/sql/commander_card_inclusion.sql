-- uses: recommendations
SELECT * EXCLUDE (priority, list_idx, parent_id) FROM recommendations
