SELECT entry_date AS time FROM lounge_entries
