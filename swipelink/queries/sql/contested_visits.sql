SELECT
    visit_id, card_no, count(*) AS entries, count(DISTINCT a) AS names,
    first(entry_id ORDER BY score DESC, entry_id) AS best_entry_id, max(score) AS best_score, min(score) AS worst_score
FROM @matches
GROUP BY ALL
HAVING names > 1
