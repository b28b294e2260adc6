-- uses: cards, fields, newest_good
SELECT oracle_id, name,
       left(sha256(to_json(['commanders', oracle_id])::VARCHAR), 32) AS row_id,
       (SELECT 'run-' || max(run_id) || '-responses-' || count(*) FROM lookup_responses) AS load_id,
       bodies['commander_data'] AS commander_data,
       bodies['new_cards'] AS new_cards,
       bodies['high_synergy_cards'] AS high_synergy_cards,
       bodies['top_cards'] AS top_cards,
       bodies['top_creatures'] AS top_creatures,
       bodies['top_instants'] AS top_instants,
       bodies['top_sorceries'] AS top_sorceries,
       bodies['top_enchantments'] AS top_enchantments,
       bodies['top_artifacts'] AS top_artifacts,
       bodies['top_mana_artifacts'] AS top_mana_artifacts,
       bodies['top_planeswalkers'] AS top_planeswalkers,
       bodies['top_utility_lands'] AS top_utility_lands,
       bodies['top_lands'] AS top_lands
FROM cards
JOIN (
    SELECT commander_name AS name, map_from_entries(list((field, body))) AS bodies
    FROM newest_good JOIN fields USING (lookup)
    GROUP BY commander_name HAVING count(*) = 13
) USING (name)
WHERE card_details.commander
