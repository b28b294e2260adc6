SELECT DISTINCT commander_name, deck_id, card_name FROM deck_cards
WHERE commander_name IS NOT NULL AND card_name IS NOT NULL
