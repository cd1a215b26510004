WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY site_key ORDER BY entry_day DESC) AS age,
        row_number() OVER (PARTITION BY site_key, matched_lounge ORDER BY entry_day DESC) AS age_of_label
    FROM @site_crosswalk
)
SELECT
    site_key, min(entry_day) AS first_day, max(entry_day) AS last_day, matched_lounge, count(*) AS days_seen,
    min(age) = 1 AS is_latest
FROM numbered
GROUP BY site_key, matched_lounge, age - age_of_label
