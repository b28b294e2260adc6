-- uses: scores_by_name
WITH RECURSIVE edges AS (
    SELECT 'commander:' || commander_name AS commander, 'card:' || card_name AS card, synergy_score
    FROM scores_by_name WHERE synergy_score > 0
), origin AS (
    SELECT DISTINCT commander AS node FROM edges
    WHERE commander = 'commander:Ysmerane, Keeper of Lanterns'
), arcs AS (
    SELECT commander AS source, card AS target, synergy_score FROM edges
    UNION ALL
    SELECT card, commander, synergy_score FROM edges
), moves AS (
    SELECT source, target,
           0.85 * synergy_score / sum(synergy_score) OVER (PARTITION BY source) AS share
    FROM arcs
    UNION ALL
    SELECT DISTINCT source, (FROM origin), 0.15 FROM arcs
), walk AS (
    SELECT 0 AS step, node, 1::DOUBLE AS mass FROM origin
    UNION ALL
    SELECT step + 1, target, sum(mass * share) FROM walk JOIN moves ON source = node
    WHERE step < 20 GROUP BY ALL
)
SELECT node[6:] AS card_name, mass AS score,
       node NOT IN (SELECT card FROM edges WHERE commander = (FROM origin)) AS is_new
FROM walk
WHERE step = 20 AND starts_with(node, 'card:') AND mass > 0
