SELECT DISTINCT * FROM decks
