WITH latest AS (SELECT DISTINCT ON (entry_id) * FROM entry_corrections ORDER BY changed_at DESC, correction_id DESC)
SELECT entry_id, entry_date, entry_time, name, lounge, card, type, flight, 'kept' AS origin
FROM lounge_entries ANTI JOIN latest USING (entry_id)
UNION ALL
SELECT
    entry_id, c.entry_date, c.entry_time, c.name, c.lounge, c.card, c.type, flight,
    if(e.entry_id IS NULL, 'added', 'corrected')
FROM latest c LEFT JOIN lounge_entries e USING (entry_id)
WHERE NOT voided
