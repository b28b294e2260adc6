-- uses: cards
SELECT * FROM cards WHERE name IS NOT NULL
QUALIFY oracle_id = min(oracle_id) OVER (PARTITION BY name)
