WITH rare AS (
    SELECT list(DISTINCT card_no) AS cards FROM @card_swipes WHERE person_key != '' GROUP BY person_key
    HAVING len(cards) <= 3
)
SELECT a, unnest(cards) AS b FROM (SELECT unnest(cards) AS a, cards FROM rare)
UNION SELECT card_no, card_no FROM @card_swipes
