SELECT e.entry_id, o.entry_id AS original_id, e.person_key AS a, o.person_key AS b
FROM @entries e JOIN @entries o USING (entry_day, site_key)
WHERE e.matchable AND o.matchable AND o.entry_id < e.entry_id
    AND abs(epoch_us(e.entry_datetime) - epoch_us(o.entry_datetime)) <= 15 * 60e6
