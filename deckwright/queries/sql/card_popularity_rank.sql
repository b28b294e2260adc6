-- uses: holdings, cards
SELECT oracle_id, name, num_decks,
       num_decks / (SELECT nullif(count(DISTINCT deck_id), 0) FROM deck_cards) AS deck_share,
       if(num_decks > 0, rank() OVER (ORDER BY num_decks DESC), NULL) AS deck_rank, edhrec_rank
FROM (
    SELECT oracle_id, name, edhrec_rank, count(deck_id) AS num_decks
    FROM cards LEFT JOIN holdings ON card_name = name GROUP BY ALL
)
