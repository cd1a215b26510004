WITH linked AS (
    SELECT site_key AS site, strftime(e.entry_day, '%Y-%m') AS month, matched_lounge, visit_site, score
    FROM @located(@entries, @visits) e LEFT JOIN @matches USING (entry_id)
)
SELECT
    coalesce(site, 'ALL') AS site_key, coalesce(month, 'ALL') AS entry_month, count(*) AS entries,
    count(score) AS matches, count(*) FILTER (visit_site != '' AND visit_site = matched_lounge) AS same_site_matches,
    count(score) / count(*) AS match_rate, avg(score) AS mean_score
FROM linked
GROUP BY CUBE (site, month)
HAVING count(*) > 0
