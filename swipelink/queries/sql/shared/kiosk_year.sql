SELECT DISTINCT * FROM @kiosk_rows WHERE year(entry_day) = 2025
