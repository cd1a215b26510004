SELECT entry_id, entry_day, name, l.entry_datetime, card_no
FROM @linked(@winter_extract(@entries), @winter_extract(@visits)) l JOIN @entries USING (entry_id)
