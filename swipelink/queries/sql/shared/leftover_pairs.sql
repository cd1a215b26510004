SELECT *
FROM @day_pairs(@entries, @visits)
WHERE (entry_datetime IS NULL OR abs(gap_micros) <= 90 * 60e6)
    AND entry_id NOT IN (SELECT entry_id FROM @matches) AND visit_id NOT IN (SELECT visit_id FROM @matches)
