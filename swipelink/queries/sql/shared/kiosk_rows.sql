SELECT
    k.*,
    if(time[:4] != '0000', try_cast(regexp_extract(time, '^\d{4}-\d\d-\d\d') AS DATE), NULL) AS entry_day,
    written AS entry_datetime,
    written IS NOT NULL AND coalesce(name, '') != '' AS matchable
FROM @keyed(@kiosk_texts) k LEFT JOIN @text_times(@kiosk_texts) USING (time)
