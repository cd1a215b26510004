SELECT 'entries' AS side, entry_day AS log_day, site_key, min(entry_id) AS first_id, count(*) AS row_count
FROM @entries
GROUP BY ALL
UNION ALL SELECT 'visits', visit_day, site_key, min(visit_id), count(*) FROM @visits GROUP BY ALL
