SELECT DISTINCT * FROM oracle_cards
