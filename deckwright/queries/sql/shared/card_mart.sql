-- uses: best_entries, cards_by_name
SELECT commander_oracle_id, commander_name, card_name, card_slug, mana_cost, oracle_text, rarity,
       best.cmc, best.type_line, inclusion_rate, synergy_score, recommendation_type, num_decks,
       potential_decks
FROM best_entries best LEFT JOIN cards_by_name ON name = card_name
