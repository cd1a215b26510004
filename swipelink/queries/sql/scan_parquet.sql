SELECT * FROM lounge_entries
