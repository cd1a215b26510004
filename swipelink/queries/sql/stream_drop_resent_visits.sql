SELECT DISTINCT visit_id, visit_datetime, name, site AS lounge_code, card_no FROM @reader_rows
