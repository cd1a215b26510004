SELECT visit_id, name, name AS site, NULL::VARCHAR AS card_no, visit_datetime, visit_datetime::DATE AS visit_day
FROM sheet_visits
