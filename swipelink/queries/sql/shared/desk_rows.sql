SELECT * FROM @timed_desk_rows(lounge_entries)
