SELECT entry_id, entry_date, entry_time, entry_datetime FROM @desk_rows
