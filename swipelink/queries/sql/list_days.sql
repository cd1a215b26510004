SELECT entry_day FROM @distinct_days ORDER BY entry_day
