SELECT entry_id, name, e.entry_datetime, card_no FROM @entries e LEFT JOIN @matches USING (entry_id)
