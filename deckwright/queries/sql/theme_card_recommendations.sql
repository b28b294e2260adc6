-- uses: headers, holdings
WITH tagged AS (
    SELECT commander_name, theme, deck_id, card_name FROM holdings JOIN headers USING (deck_id)
    WHERE commander_name IS NOT NULL AND theme IS NOT NULL
), counted AS (
    SELECT DISTINCT commander_name, theme, card_name,
           count(*) OVER (PARTITION BY commander_name, theme, card_name) AS num_decks,
           count(*) OVER (PARTITION BY commander_name, card_name) AS card_decks,
           count(DISTINCT deck_id) OVER (PARTITION BY commander_name, theme) AS theme_decks,
           count(DISTINCT deck_id) OVER (PARTITION BY commander_name) AS tagged_decks
    FROM tagged
)
SELECT commander_name, theme,
       row_number() OVER (
           PARTITION BY commander_name, theme
           ORDER BY num_decks * tagged_decks - card_decks * theme_decks DESC, card_name
       )::INT AS place,
       card_name, num_decks, theme_decks,
       num_decks / theme_decks - card_decks / tagged_decks AS theme_synergy
FROM counted
WHERE theme_decks >= 5 AND num_decks * tagged_decks > card_decks * theme_decks
QUALIFY place <= 10
