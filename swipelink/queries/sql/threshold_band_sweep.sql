WITH settings AS (
    SELECT band_minutes, unnest([55, 62, 70, 80, 90, 100]) AS threshold
    FROM (SELECT unnest([5, 15, 30]) AS band_minutes)
),
chosen AS (
    SELECT DISTINCT ON (band_minutes, threshold, entry_id) *
    FROM settings LEFT JOIN @scored(@half_hour_pairs) ON abs(gap_micros) <= band_minutes * 60e6 AND score >= threshold
    ORDER BY score DESC, visit_id
)
SELECT
    band_minutes, threshold, count(entry_id) AS matches, count(DISTINCT visit_id) AS visits_used,
    count(card_no) AS matches_with_card
FROM chosen
GROUP BY ALL
