-- uses: deck_counts
SELECT commander_name, card_name, num_decks, potential_decks,
       num_decks / potential_decks AS inclusion_rate, card_decks / all_decks AS overall_rate,
       inclusion_rate - overall_rate AS synergy_score
FROM deck_counts
