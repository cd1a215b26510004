SELECT entry_id, entry_datetime, name FROM @entries WHERE matchable
