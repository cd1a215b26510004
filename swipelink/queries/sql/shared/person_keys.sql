-- The person key of every name in $1.
WITH stripped AS (
    SELECT DISTINCT name, trim(regexp_replace(coalesce(name, ''), '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g')) AS text
    FROM $1
),
-- DuckDB's upper() never lengthens a text. These are the Latin letters of the capitals that are longer.
capitals AS (
    SELECT name, array_to_string(list_transform(string_split(text, ''), lambda letter: coalesce(MAP {
        'ß': 'SS', 'ŉ': 'N', 'ǰ': 'J', 'ẖ': 'H', 'ẗ': 'T', 'ẘ': 'W', 'ẙ': 'Y', 'ẚ': 'A',
        'ﬀ': 'FF', 'ﬁ': 'FI', 'ﬂ': 'FL', 'ﬃ': 'FFI', 'ﬄ': 'FFL', 'ﬅ': 'ST', 'ﬆ': 'ST'
    }[letter], upper(letter))), '') AS text
    FROM stripped
),
kept AS (SELECT name, regexp_replace(text, '[^A-Z/ ]', '', 'g') AS text FROM capitals)
SELECT name, trim(array_to_string(list_reverse(string_split(regexp_replace(text, ' +', ' ', 'g'), '/')), ' ')) AS key
FROM kept
