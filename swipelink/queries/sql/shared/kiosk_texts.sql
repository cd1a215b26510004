SELECT *, entry_date AS time, lounge AS site FROM kiosk_entries
