SELECT 'entries' AS side, entry_id AS row_id, entry_day AS log_day FROM @desk_rows WHERE year(entry_day) = 2025
UNION ALL SELECT 'visits', visit_id, visit_day FROM @visits
