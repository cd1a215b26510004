SELECT entry_id, visit_id, score, card_no FROM @candidates WHERE score >= 62
