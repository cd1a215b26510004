SELECT entry_date_only AS entry_day, entry_id, matched_lounge, card_no FROM @linked(@entries, @visits)
