SELECT entry_id, visit_id, shift_micros, score, card_no FROM @matched(@entries, @clock_corrected_visits)
