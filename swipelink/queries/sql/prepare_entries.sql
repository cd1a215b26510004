SELECT entry_id, entry_day, entry_datetime, name, matchable FROM @entries
