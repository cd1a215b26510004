SELECT DISTINCT ON (e.entry_id)
    e.entry_id, s.entry_id AS source_entry_id, s.card_no, (e.entry_day - s.entry_day)::INT AS days_since
FROM @entries e
LEFT JOIN (FROM @matches WHERE score >= 90 AND trim(card_no, '0') != '') s
    ON s.a = e.person_key AND s.entry_day < e.entry_day
WHERE e.entry_id NOT IN (SELECT entry_id FROM @matches)
ORDER BY s.entry_datetime DESC, s.entry_id
