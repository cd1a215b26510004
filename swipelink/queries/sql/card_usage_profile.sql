WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY card_no, entry_site) AS at_site FROM @matches WHERE trim(card_no, '0') != ''
)
SELECT
    card_no, count(*) AS entries, count(DISTINCT visit_id) AS visits, count(DISTINCT entry_day) AS active_days,
    min(entry_datetime) AS first_entry, max(entry_datetime) AS last_entry,
    count(DISTINCT nullif(entry_site, '')) AS sites,
    first(entry_site ORDER BY at_site DESC, entry_site) FILTER (entry_site != '') AS top_site
FROM used
GROUP BY card_no
