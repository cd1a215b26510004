WITH days AS (
    SELECT 'lounge_entries' AS log, entry_day AS day FROM @desk_rows
    UNION ALL SELECT 'kiosk_entries', entry_day FROM @kiosk_rows
    UNION ALL SELECT 'pass_visits', visit_day FROM @pass_rows
    UNION ALL SELECT 'reader_visits', visit_day FROM @reader_rows
    UNION ALL SELECT 'sheet_visits', visit_day FROM @sheet_rows
),
layouts (table_name, time_column, site_column, filters_apply, has_card_number) AS (
    VALUES
    ('lounge_entries', 'entry_date', 'lounge', true, false),
    ('kiosk_entries', 'entry_date', 'lounge', false, false),
    ('pass_visits', 'time', 'airport_code', false, true),
    ('reader_visits', 'time', 'lounge_code', false, true),
    ('sheet_visits', 'visit_datetime', 'name', false, false)
)
SELECT
    layouts.*, count(log) AS row_count, count(log) - count(day) AS undated_rows,
    count(*) FILTER (year(day) = 2025) AS year_rows
FROM layouts LEFT JOIN days ON log = table_name
GROUP BY ALL
