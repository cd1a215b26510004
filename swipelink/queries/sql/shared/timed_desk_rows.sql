-- The desk log $1 with its days and times.
WITH parts AS (
    SELECT *, unnest(regexp_extract(
        entry_time, '^ *(\d\d?):([0-5]\d)(?::([0-5]\d(?:\.\d{1,6})?))?(?: ([AaPp])[Mm])? *$', ['h', 'm', 's', 'half']
    ))
    FROM $1
)
SELECT
    * EXCLUDE (h, m, s, half),
    lounge AS site,
    if(entry_date[:4] != '0000', try_cast(regexp_extract(entry_date, '^\d{4}-\d\d-\d\d') AS DATE), NULL) AS entry_day,
    entry_day + to_minutes(try_cast(m AS INT)) + to_microseconds((('0' || s)::DECIMAL(18, 6) * 1000000)::BIGINT)
    + to_hours(CASE
        WHEN half = '' AND try_cast(h AS INT) < 24 THEN try_cast(h AS INT)
        WHEN half != '' AND try_cast(h AS INT) BETWEEN 1 AND 12
            THEN try_cast(h AS INT) % 12 + if(lower(half) = 'p', 12, 0)
    END) AS entry_datetime,
    coalesce(card = 'Priority Pass' AND type = 'Main Passenger', false) AS eligible
FROM parts
