-- uses: entries
WITH fetches AS (
    SELECT commander_name, lookup, list(response_id ORDER BY run_id DESC) AS ids
    FROM (
        SELECT commander_name, lookup, run_id,
               last(response_id ORDER BY requested_at, response_id) AS response_id
        FROM responses WHERE good GROUP BY ALL
    )
    GROUP BY ALL HAVING count(*) >= 2
), sides AS (
    SELECT commander_name, lookup, name AS card_name, age, max(synergy) AS synergy
    FROM (SELECT *, unnest(ids[1:2]) AS response_id, unnest([1, 2]) AS age FROM fetches)
    JOIN entries USING (response_id)
    WHERE name IS NOT NULL GROUP BY ALL
)
SELECT commander_name, lookup, card_name,
       CASE WHEN o.age IS NULL THEN 'entered' WHEN n.age IS NULL THEN 'left' ELSE 'stayed' END
           AS status,
       o.synergy AS old_synergy, n.synergy AS new_synergy, n.synergy - o.synergy AS synergy_change
FROM (FROM sides WHERE age = 1) n
FULL JOIN (FROM sides WHERE age = 2) o USING (commander_name, lookup, card_name)
