SELECT *, entry_date_only IN (
    SELECT entry_day FROM @entries WHERE loaded_at >= '2025-12-01'
    UNION SELECT visit_day FROM @visits WHERE loaded_at >= '2025-12-01'
) AS rewritten
FROM @linked(@entries, @visits)
