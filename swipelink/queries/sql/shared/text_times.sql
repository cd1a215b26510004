-- Every readable value of the column time in $1: as written, and in UTC.
WITH parts AS (
    SELECT DISTINCT time, unnest(regexp_extract(
        time,
        '^ *(\d{4}-\d\d-\d\d)(?:[ T](\d\d):([0-5]\d)(?::([0-5]\d(?:\.\d{1,6})?))?(?:Z|([+-])(\d\d):([0-5]\d))?)? *$',
        ['date', 'h', 'm', 's', 'sign', 'offset_h', 'offset_m']
    ))
    FROM $1
),
numbers AS (
    SELECT
        time,
        try_cast(date AS DATE) AS day,
        ('0' || h)::BIGINT * 60 + ('0' || m)::BIGINT AS minutes,
        (('0' || s)::DECIMAL(18, 6) * 1000000)::BIGINT AS micros,
        if(sign = '-', -1, 1) * (('0' || offset_h)::BIGINT * 60 + ('0' || offset_m)::BIGINT) AS ahead
    FROM parts
)
SELECT time, day + to_minutes(minutes) + to_microseconds(micros) AS written, written - to_minutes(ahead) AS utc
FROM numbers
WHERE year(day) > 0 AND minutes < 24 * 60 AND abs(ahead) <= 18 * 60
