SELECT parent_id, recommendation_type, list_idx, name AS card_name, sanitized AS card_slug,
       num_decks, potential_decks, synergy AS synergy_score, cmc, type_line
FROM commander_lists JOIN list_types USING (field, header)
