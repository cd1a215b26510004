WITH close AS (SELECT * FROM @scored(@leftover_pairs) WHERE score >= 90),
second AS (SELECT DISTINCT ON (entry_id) * FROM close WHERE matchable ORDER BY score DESC, visit_id),
third AS (
    SELECT DISTINCT ON (entry_id) *
    FROM close
    WHERE entry_datetime IS NULL AND visit_id NOT IN (SELECT visit_id FROM second)
    ORDER BY score DESC, visit_id
)
SELECT entry_id, 1 AS pass_number, visit_id, score, card_no FROM @matches
UNION ALL SELECT entry_id, 2, visit_id, score, card_no FROM second
UNION ALL SELECT entry_id, 3, visit_id, score, card_no FROM third
