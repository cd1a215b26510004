SELECT entry_id, name, type, link.* EXCLUDE (entry_id)
FROM kiosk_entries JOIN @linked(@kiosk_year, @visits) link USING (entry_id)
