SELECT entry_id, visit_id, score, entry_datetime, visit_datetime, card_no FROM @matches
