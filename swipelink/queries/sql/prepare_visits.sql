SELECT visit_id, visit_day, visit_datetime, name, site AS lounge_code, card_no FROM @visits
