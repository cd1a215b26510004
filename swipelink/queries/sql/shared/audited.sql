-- The matches $1 in the shape of the audit.
SELECT
    entry_name, visit_name, printf('%.1f', score)::DOUBLE AS match_score, entry_datetime, visit_datetime, card_no,
    entry_day::VARCHAR AS entry_day
FROM $1
