-- The site key of every value of the column site in $1.
SELECT DISTINCT
    site,
    lower(regexp_replace(coalesce(site, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS key
FROM $1
