-- uses: cards
SELECT oracle_id, name AS commander_name, type_line, oracle_text, edhrec_rank,
       concat_ws(',', if(type_line ILIKE '%artifact%', 'type_line', NULL),
                 if(oracle_text ILIKE '%artifact%', 'oracle_text', NULL)) AS found_in,
       row_number() OVER (ORDER BY edhrec_rank NULLS LAST, oracle_id) AS place
FROM cards
WHERE oracle_id IN (SELECT oracle_id FROM commanders) AND found_in <> ''
