SELECT visit_id, visit_day, visit_datetime FROM @visits WHERE visit_day IN (SELECT entry_day FROM @entries)
