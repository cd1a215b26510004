SELECT *, entry_datetime IS NOT NULL AND coalesce(name, '') != '' AS matchable FROM @keyed(@desk_rows)
