-- What the job adds to the entries $1 from the visits $2.
SELECT entry_id, e.entry_day AS entry_date_only, e.entry_datetime, site_key AS lounge_clean, matched_lounge, card_no
FROM @located($1, $2) e LEFT JOIN @matched($1, $2) USING (entry_id)
