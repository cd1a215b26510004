WITH heard AS (
    SELECT
        e.site_key, visit_site_key, entry_day,
        (SELECT max(visit_day) FROM @visits v WHERE v.site_key = visit_site_key AND visit_day <= entry_day) AS earlier,
        (SELECT min(visit_day) FROM @visits v WHERE v.site_key = visit_site_key AND visit_day >= entry_day) AS later
    FROM @entries e JOIN @site_map_from_matches USING (site_key)
)
SELECT
    site_key, coalesce(earlier + 1, DATE '2025-01-01') AS first_day, coalesce(later - 1, DATE '2025-12-31') AS last_day,
    visit_site_key, count(DISTINCT entry_day) AS entry_days, count(*) AS entries
FROM heard
WHERE earlier IS DISTINCT FROM entry_day
GROUP BY ALL
HAVING entry_days >= 2
