SELECT entry_id, name, e.entry_datetime, score IS NOT NULL AS in_audit, card_no
FROM @entries e LEFT JOIN @matches USING (entry_id)
