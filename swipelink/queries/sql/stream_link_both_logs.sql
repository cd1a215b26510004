SELECT entry_id, visit_id, score, card_no FROM @matches
