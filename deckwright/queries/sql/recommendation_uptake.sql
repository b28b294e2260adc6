-- uses: headers, scores_by_name
SELECT headers.commander_name, count(*) AS swaps,
       count(*) FILTER (added.synergy_score > 0) AS added_as_advised,
       count(*) FILTER (removed.synergy_score < 0) AS removed_as_advised,
       count(added.synergy_score + removed.synergy_score) AS scored_swaps,
       avg(added.synergy_score) FILTER (removed.synergy_score IS NOT NULL) AS avg_added_score,
       avg(removed.synergy_score) FILTER (added.synergy_score IS NOT NULL) AS avg_removed_score
FROM (SELECT DISTINCT * FROM card_swaps)
JOIN headers USING (deck_id)
LEFT JOIN scores_by_name added
    ON added.commander_name = headers.commander_name AND added.card_name = added_card
LEFT JOIN scores_by_name removed
    ON removed.commander_name = headers.commander_name AND removed.card_name = removed_card
WHERE added_card <> removed_card AND headers.commander_name IS NOT NULL
GROUP BY headers.commander_name
