SELECT
    entry_id, e.entry_day,
    CASE
        WHEN e.entry_datetime IS NULL THEN 'no_time'
        WHEN coalesce(name, '') = '' THEN 'no_name'
        WHEN e.entry_day NOT IN (SELECT visit_day FROM @visits) THEN 'no_visits_that_day'
        WHEN score IS NULL THEN 'no_visit_in_band'
        ELSE 'low_score'
    END AS reason,
    if(score > 0, visit_id, NULL) AS best_visit_id, score AS best_score
FROM @entries e LEFT JOIN @winners(@candidates) USING (entry_id)
WHERE coalesce(score, 0) < 62
