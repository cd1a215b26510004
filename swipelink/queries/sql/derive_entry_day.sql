SELECT entry_id, entry_date[:10] AS entry_date_str, entry_day::TIMESTAMP AS entry_datets, entry_day AS entry_date_only
FROM @desk_rows
