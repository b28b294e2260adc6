SELECT DISTINCT deck_id, card_name FROM deck_cards WHERE card_name IS NOT NULL
