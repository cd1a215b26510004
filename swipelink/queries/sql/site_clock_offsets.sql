WITH nearest AS (
    SELECT DISTINCT ON (entry_id) *
    FROM @day_pairs(@entries, @visits)
    WHERE a != '' AND a = b AND abs(gap_micros) <= 90 * 60e6
    ORDER BY abs(gap_micros), visit_id
)
SELECT
    visit_site AS site_key, strftime(visit_day, '%Y-%m') AS visit_month, count(*) AS pairs,
    list(gap_micros ORDER BY gap_micros)[(count(*) + 1) // 2] AS median_gap_micros
FROM nearest
GROUP BY ALL
