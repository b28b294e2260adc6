"""Models trained on decks and lists and evaluated on held-out data."""
