SELECT DISTINCT entry_day, site_key, matched_lounge, site_score AS score FROM @located(@entries, @visits)
