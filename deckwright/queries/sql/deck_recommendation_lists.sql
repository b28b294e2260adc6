-- uses: deck_counts, cards_by_name
WITH facts AS (
    SELECT name AS card_name, coalesce(contains(oracle_text, 'yield {'), false) AS makes_mana,
           CASE WHEN contains(type_line, 'Creature') THEN 'creature'
                WHEN contains(type_line, 'Instant') THEN 'instant'
                WHEN contains(type_line, 'Sorcery') THEN 'sorcery'
                WHEN contains(type_line, 'Enchantment') THEN 'enchantment'
                WHEN contains(type_line, 'Artifact')
                    THEN if(makes_mana, 'mana_artifact', 'utility_artifact')
                WHEN contains(type_line, 'Planeswalker') THEN 'planeswalker'
                WHEN contains(type_line, 'Land') THEN if(makes_mana, 'land', 'utility_land')
           END AS type_list,
           if((SELECT max(released_at) FROM cards) - released_at <= 180, 'new_card', NULL)
               AS new_list
    FROM cards_by_name
), listed AS (
    SELECT *, unnest(['high_synergy', 'top_cards', type_list, new_list]) AS recommendation_type,
           num_decks::HUGEINT * all_decks - card_decks::HUGEINT * potential_decks AS exact_synergy
    FROM deck_counts LEFT JOIN facts USING (card_name)
)
SELECT commander_name, recommendation_type,
       row_number() OVER (
           PARTITION BY commander_name, recommendation_type
           ORDER BY if(recommendation_type = 'high_synergy', exact_synergy, num_decks) DESC,
                    card_name
       )::INT AS place,
       card_name, num_decks, potential_decks,
       num_decks / potential_decks - card_decks / all_decks AS synergy_score
FROM listed
WHERE recommendation_type IS NOT NULL
QUALIFY place <= 10
