-- The distinct site keys a and b in $1, with their words in order, if their lengths allow a ratio of 85.
WITH pairs AS (SELECT DISTINCT a, b FROM $1)
SELECT
    a, b,
    coalesce(array_to_string(list_sort(regexp_extract_all(a, '[^\t-\r\x1c-\x1f\x85\pZ]+')), ' '), '') AS x,
    coalesce(array_to_string(list_sort(regexp_extract_all(b, '[^\t-\r\x1c-\x1f\x85\pZ]+')), ' '), '') AS y
FROM pairs
WHERE 200 * least(length(x), length(y)) >= 85 * (length(x) + length(y))
