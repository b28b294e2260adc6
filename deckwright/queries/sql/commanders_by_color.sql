-- uses: cards
SELECT oracle_id, name AS commander_name, mana_cost, colors, edhrec_rank,
       row_number() OVER (ORDER BY edhrec_rank NULLS LAST, oracle_id) AS place
FROM (
    SELECT *, array_to_string(regexp_extract_all(mana_cost, '\{[^}]*\}'), '') AS symbols,
           array_to_string([c FOR c IN ['W', 'U', 'B', 'R', 'G'] IF contains(symbols, c)], '')
               AS colors
    FROM cards SEMI JOIN commanders USING (oracle_id)
)
WHERE regexp_full_match(colors, '[WUB]+')
