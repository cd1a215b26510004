WITH faults AS (
    SELECT 'entries' AS side, entry_id AS row_id, CASE
        WHEN entry_day IS NULL THEN ['bad_date', entry_date]
        WHEN entry_datetime IS NULL THEN ['bad_time', entry_time]
        WHEN coalesce(name, '') = '' THEN ['no_name', name]
        WHEN person_key = '' THEN ['no_letters', name]
    END AS fault
    FROM @all_entries
    UNION ALL
    SELECT 'visits', visit_id, CASE
        WHEN visit_datetime IS NULL THEN ['bad_time', time]
        WHEN coalesce(name, '') = '' THEN ['no_name', name]
        WHEN person_key = '' THEN ['no_letters', name]
        WHEN trim(coalesce(card_no, ''), '0') = '' THEN ['no_card', card_no]
    END
    FROM @all_visits
)
SELECT side, row_id, fault[1] AS reason, fault[2] AS raw_value FROM faults WHERE fault IS NOT NULL
