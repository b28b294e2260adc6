SELECT c.oracle_id AS commander_oracle_id, c.name AS commander_name, l.name AS card_name,
       l.sanitized AS card_slug, l.num_decks, l.potential_decks,
       CASE WHEN l.potential_decks > 0
            THEN round(l.num_decks / l.potential_decks * 10000) / 10000 END AS inclusion_rate,
       l.synergy AS synergy_score, l.cmc, l.type_line, t.recommendation_type,
       t.priority, l.list_idx, l.parent_id
FROM commander_lists l
JOIN list_types t USING (field, header)
JOIN commanders c ON c.row_id = l.parent_id
