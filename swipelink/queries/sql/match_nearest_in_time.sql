SELECT entry_id, visit_id, gap_micros, score, card_no
FROM @candidates
WHERE score >= 62
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY abs(gap_micros), score DESC, visit_id) = 1
