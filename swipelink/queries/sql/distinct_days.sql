SELECT DISTINCT entry_day FROM @entries
