SELECT entry_id, entry_day, site_key, matched_lounge FROM @located(@entries, @visits)
