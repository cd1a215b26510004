WITH holders AS (
    SELECT DISTINCT ON (card_no) card_no, person_key AS b
    FROM @card_swipes
    WHERE person_key != ''
    GROUP BY card_no, person_key
    ORDER BY count(*) DESC, person_key
)
SELECT visit_id, card_no, person_key AS a, b FROM @card_swipes JOIN holders USING (card_no) WHERE person_key != ''
