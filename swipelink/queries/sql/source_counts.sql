SELECT 'entries' AS side, count(*) AS row_count FROM @desk_rows WHERE year(entry_day) = 2025
UNION ALL SELECT 'visits', count(*) FROM @visits
