-- uses: fresh_commander_mart, newest_good, entries
SELECT DISTINCT ON (oracle_id, e.name)
       oracle_id AS commander_oracle_id, commander_name, e.name AS card_name, e.type_line,
       synergy AS synergy_score,
       CASE WHEN potential_decks > 0
            THEN round(num_decks / potential_decks * 10000) / 10000 END AS inclusion_rate
FROM fresh_commander_mart
JOIN (SELECT commander_name, response_id FROM newest_good) USING (commander_name)
JOIN entries e USING (response_id)
JOIN list_types USING (field, header)
ORDER BY synergy DESC NULLS LAST, priority, list_idx
