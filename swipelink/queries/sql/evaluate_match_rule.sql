SELECT
    threshold::INT AS threshold,
    count(*) FILTER (score >= threshold AND same_person) AS true_accepts,
    count(*) FILTER (score >= threshold AND NOT same_person) AS false_accepts,
    count(*) FILTER (score < threshold AND same_person) AS false_rejects,
    count(*) FILTER (score < threshold AND NOT same_person) AS true_rejects,
    true_accepts / nullif(true_accepts + false_accepts, 0) AS match_precision,
    true_accepts / nullif(true_accepts + false_rejects, 0) AS match_recall
FROM range(101) t (threshold) LEFT JOIN @labelled ON true
GROUP BY t.threshold
