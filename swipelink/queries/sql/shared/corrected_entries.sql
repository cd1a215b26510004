SELECT *, entry_datetime IS NOT NULL AND coalesce(name, '') != '' AS matchable
FROM @keyed(@timed_desk_rows(@merge_entry_corrections))
WHERE eligible AND year(entry_day) = 2025
