SELECT entry_id, site_key, entry_datetime + INTERVAL 24 HOUR AS deadline
FROM @entries
WHERE matchable AND entry_id NOT IN (
    SELECT entry_id FROM @candidates WHERE score >= 62 AND loaded_at <= entry_datetime + INTERVAL 24 HOUR
)
