SELECT visit_id, time, visit_datetime FROM @reader_rows
