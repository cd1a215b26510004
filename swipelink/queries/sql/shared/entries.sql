SELECT * FROM @all_entries WHERE eligible AND year(entry_day) = 2025
