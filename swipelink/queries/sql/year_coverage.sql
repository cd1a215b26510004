SELECT
    year(coalesce(entry_day, visit_day))::INT AS log_year, count(entry_id) AS entry_rows, count(visit_id) AS visit_rows,
    entry_rows > 0 AND visit_rows > 0 AS is_common
FROM (FROM @desk_rows UNION ALL BY NAME FROM @pass_rows)
WHERE log_year IS NOT NULL
GROUP BY log_year
