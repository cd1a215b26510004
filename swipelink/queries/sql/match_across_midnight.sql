SELECT entry_id, visit_id, score, card_no, other_day FROM @winners(@scored(@open_band_pairs)) WHERE score >= 62
