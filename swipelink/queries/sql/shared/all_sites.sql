SELECT site_key, count(*) AS row_count
FROM (SELECT site_key FROM @all_entries UNION ALL SELECT site_key FROM @all_visits)
WHERE site_key != ''
GROUP BY ALL
