-- uses: cards
SELECT row_id, oracle_id, commanders.name, mana_cost, cmc, type_line, oracle_text, power, toughness,
       rarity, "set" AS set_code, set_name, edhrec_rank
FROM commanders LEFT JOIN cards USING (oracle_id)
