SELECT 'entries' AS side, log_year FROM @year_coverage WHERE entry_rows > 0
UNION ALL SELECT 'visits', log_year FROM @year_coverage WHERE visit_rows > 0
