SELECT visit_id, visit_day, visit_datetime, person_key, site_key, card_no FROM @all_visits WHERE visit_day IS NOT NULL
