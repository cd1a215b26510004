SELECT * FROM @linked(@autumn_extract(@entries), @autumn_extract(@visits)) WHERE entry_date_only < '2025-07-01'
UNION ALL SELECT * FROM @linked(@entries, @visits) WHERE entry_date_only >= '2025-07-01'
