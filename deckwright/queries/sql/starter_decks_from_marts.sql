-- uses: fresh_card_mart, newest_good
SELECT commander_oracle_id, card_group,
       row_number() OVER (
           PARTITION BY commander_oracle_id, card_group
           ORDER BY inclusion_rate DESC NULLS LAST, card_name
       )::INT AS place,
       commander_name,
       CASE card_group WHEN 'land' THEN lands WHEN 'creature' THEN creatures ELSE rest END AS slots,
       card_name, inclusion_rate, synergy_score
FROM (
    SELECT *, split_part(type_line, ' // ', 1) AS front,
           CASE WHEN contains(front, 'Land') THEN 'land'
                WHEN contains(front, 'Creature') THEN 'creature' ELSE 'other' END AS card_group
    FROM fresh_card_mart WHERE type_line IS NOT NULL AND card_name <> commander_name
)
JOIN (
    SELECT commander_name, (body ->> '$.type_counts.creature')::BIGINT AS creatures,
           (body ->> '$.type_counts.land')::BIGINT AS lands, 99 - creatures - lands AS rest
    FROM newest_good WHERE lookup = 'get_commander_data'
) USING (commander_name)
WHERE creatures >= 0 AND lands >= 0 AND rest >= 0
QUALIFY place <= slots
