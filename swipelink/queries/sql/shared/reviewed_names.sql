SELECT
    entry_id, visit_id, e.person_key AS a, v.person_key AS b,
    last(same_person ORDER BY reviewed_at, review_id) FILTER (same_person IS NOT NULL) AS same_person
FROM pair_reviews JOIN @all_entries e USING (entry_id) JOIN @all_visits v USING (visit_id)
GROUP BY ALL
