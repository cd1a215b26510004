SELECT 'pass' AS feed, visit_id, visit_datetime, visit_day, name, site, card_no FROM @pass_rows
UNION SELECT 'reader', visit_id, visit_datetime, visit_day, name, site, card_no::VARCHAR FROM @reader_rows
UNION SELECT 'sheet', visit_id, visit_datetime, visit_day, name, site, card_no FROM @sheet_rows
