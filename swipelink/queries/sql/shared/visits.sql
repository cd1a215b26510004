SELECT * FROM @all_visits WHERE year(visit_day) = 2025
