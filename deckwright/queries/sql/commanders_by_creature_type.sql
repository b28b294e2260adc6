-- uses: cards
SELECT creature_type,
       row_number() OVER (
           PARTITION BY creature_type ORDER BY edhrec_rank NULLS LAST, oracle_id
       )::INT AS place,
       oracle_id, name AS commander_name, type_line, edhrec_rank,
       count(*) OVER (PARTITION BY creature_type) AS commanders_of_type
FROM (
    SELECT DISTINCT *, unnest(string_split(front[strpos(front, '—') + 1:], ' ')) AS creature_type
    FROM (SELECT *, split_part(type_line, ' // ', 1) AS front FROM cards)
    SEMI JOIN commanders USING (oracle_id)
    WHERE contains(front, '—')
)
WHERE creature_type <> ''
QUALIFY place <= 10
