SELECT
    site_key, time_bucket(INTERVAL 15 MINUTE, entry_datetime) AS window_start, count(*) AS entries,
    count(*) FILTER (eligible) AS pass_entries, count(*) FILTER (eligible AND person_key = '') AS nameless_entries
FROM @all_entries
WHERE entry_datetime IS NOT NULL
GROUP BY ALL
