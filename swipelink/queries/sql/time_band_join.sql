SELECT entry_id, visit_id, entry_day, gap_micros FROM @band_pairs(@entries, @visits)
