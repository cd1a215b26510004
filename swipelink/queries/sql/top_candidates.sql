SELECT
    entry_id, (row_number() OVER (PARTITION BY entry_id ORDER BY score DESC, visit_id))::INT AS place,
    visit_id, score, card_no, place = 1 AND score >= 62 AS accepted
FROM @candidates
WHERE score > 0
QUALIFY place <= 3
