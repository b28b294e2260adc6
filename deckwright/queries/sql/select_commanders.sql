-- uses: cards
SELECT oracle_id, name, mana_cost, type_line, edhrec_rank FROM cards WHERE card_details.commander
