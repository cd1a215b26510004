SELECT 'pass' AS feed, visit_id, visit_datetime, visit_day FROM @pass_rows
UNION ALL SELECT 'reader', visit_id, visit_datetime, visit_day FROM @reader_rows
UNION ALL SELECT 'sheet', visit_id, visit_datetime, visit_day FROM @sheet_rows
