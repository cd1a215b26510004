WITH shifted AS (
    SELECT v.*, coalesce(median_gap_micros, 0) AS shift_micros, visit_datetime - to_microseconds(shift_micros) AS moment
    FROM @visits v LEFT JOIN @site_clock_offsets o
        ON v.site_key = o.site_key AND visit_month = strftime(visit_day, '%Y-%m') AND pairs >= 3
)
SELECT * REPLACE (moment AS visit_datetime, moment::DATE AS visit_day) FROM shifted
