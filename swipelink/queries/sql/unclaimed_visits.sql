SELECT
    visit_id, v.visit_datetime, site_key, v.card_no, max(score) AS best_score,
    CASE
        WHEN max(score) >= 62 THEN 'outranked'
        WHEN max(score) < 62 THEN 'low_score'
        ELSE 'no_entry_in_band'
    END AS reason
FROM @visits v LEFT JOIN @candidates USING (visit_id)
WHERE visit_id NOT IN (SELECT visit_id FROM @matches)
GROUP BY ALL
