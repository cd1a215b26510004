SELECT name, person_key, count(entry_id) AS entry_rows, count(visit_id) AS visit_rows
FROM (FROM @all_entries UNION ALL BY NAME FROM @all_visits)
WHERE name IS NOT NULL
GROUP BY ALL
