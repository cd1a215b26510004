SELECT
    entry_id, if(was.visit_id IS NULL, 'gained', 'moved') AS change_kind,
    was.visit_id AS old_visit_id, was.card_no AS old_card_no, now.visit_id AS new_visit_id, now.card_no AS new_card_no,
    was.card_no IS DISTINCT FROM now.card_no AS card_changed
FROM @matches now
JOIN @autumn_extract(@entries) USING (entry_id)
LEFT JOIN @matched(@autumn_extract(@entries), @autumn_extract(@visits)) was USING (entry_id)
WHERE was.visit_id IS DISTINCT FROM now.visit_id
