-- uses: best_entries
SELECT card_name, count(*) AS commanders,
       count(*) / (SELECT count(DISTINCT oracle_id) FROM commanders) AS commander_share,
       sum(num_decks) FILTER (inclusion_rate IS NOT NULL)
           / sum(potential_decks) FILTER (inclusion_rate IS NOT NULL) AS pooled_inclusion,
       max(synergy_score) AS max_synergy,
       count(*) FILTER (synergy_score < 0) AS avoided_by
FROM best_entries
WHERE card_name IS NOT NULL
GROUP BY card_name
