WITH card_checks AS (
    SELECT 'oracle_cards' AS table_name, count(*) AS checked,
           count(*) - count(oracle_id) AS card_id_not_null,
           count(oracle_id) - count(DISTINCT oracle_id) AS card_id_unique,
           count(*) FILTER (rarity NOT IN ('common', 'uncommon', 'rare', 'mythic'))
               AS card_rarity_accepted
    FROM oracle_cards
), commander_checks AS (
    SELECT 'commanders' AS table_name, count(*) AS checked,
           count(*) - count(oracle_id) AS commander_id_not_null,
           count(oracle_id) - count(DISTINCT oracle_id) AS commander_id_unique,
           (SELECT count(*) FROM commanders ANTI JOIN oracle_cards USING (oracle_id))
               AS commander_has_card
    FROM commanders
), list_checks AS (
    SELECT 'commander_lists' AS table_name, count(*) AS checked,
           (SELECT count(*) FROM commander_lists ANTI JOIN commanders ON row_id = parent_id)
               AS list_has_parent,
           (SELECT count(*) FROM commander_lists ANTI JOIN list_types USING (field, header))
               AS list_type_accepted,
           count(*) FILTER (potential_decks > 0 AND (num_decks < 0 OR num_decks > potential_decks))
               AS inclusion_rate_in_range
    FROM commander_lists
)
SELECT name AS check_name, table_name, checked, value AS failed, value = 0 AS passed
FROM (
    UNPIVOT (
        FROM card_checks UNION ALL BY NAME FROM commander_checks UNION ALL BY NAME FROM list_checks
    ) ON COLUMNS(* EXCLUDE (table_name, checked))
)
