SELECT
    entry_day, (row_number() OVER (ORDER BY entry_day))::INT AS day_number, count(*) AS eligible_entries,
    count(*) FILTER (matchable) AS matchable_entries,
    (SELECT count(*) FROM @visits WHERE visit_day = entry_day) AS visits
FROM @entries
GROUP BY entry_day
