-- Each day's site keys of the entries $1 against those of the visits $2.
SELECT entry_day, e.site_key AS a, v.site_key AS b, first_id
FROM (SELECT DISTINCT entry_day, site_key FROM $1) e
JOIN (SELECT visit_day, site_key, min(visit_id) AS first_id FROM $2 GROUP BY ALL) v ON entry_day = visit_day
