SELECT
    raw.* REPLACE (written AS entry_date), raw.entry_date[:10] AS entry_date_str,
    entry_date_only::TIMESTAMP AS entry_datets, entry_date_only, lounge_clean, matched_lounge, entry_datetime, card_no
FROM lounge_entries raw
JOIN @linked(@entries, @visits) USING (entry_id)
LEFT JOIN @text_times(@desk_dates) ON time = raw.entry_date
