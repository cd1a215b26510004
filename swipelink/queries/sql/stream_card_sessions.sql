WITH marked AS (
    SELECT *, visit_datetime > lag(visit_datetime) OVER in_turn + INTERVAL 15 MINUTE AS starts
    FROM @card_swipes
    WHERE visit_datetime IS NOT NULL
    WINDOW in_turn AS (PARTITION BY card_no ORDER BY visit_datetime)
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY card_no ORDER BY visit_datetime) AS stay FROM marked)
SELECT
    card_no, min(visit_datetime) AS first_swipe, max(visit_datetime) AS last_swipe, count(*) AS swipes,
    min(visit_id) AS first_visit_id
FROM numbered
GROUP BY card_no, stay
