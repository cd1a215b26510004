SELECT entry_id, matched_lounge, visit_id, score, card_no FROM @winners(@same_site_pairs) WHERE score >= 62
