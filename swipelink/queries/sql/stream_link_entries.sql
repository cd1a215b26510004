SELECT entry_id, e.entry_day, e.entry_datetime, matched_lounge, visit_id, score, card_no
FROM @located(@entries, @visits) e LEFT JOIN @matches USING (entry_id)
