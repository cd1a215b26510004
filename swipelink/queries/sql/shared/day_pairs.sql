-- The entries $1 with all of the same day's visits $2.
SELECT
    entry_id, entry_day, entry_datetime, matchable, e.name AS entry_name, e.person_key AS a, e.site_key AS entry_site,
    v.* EXCLUDE (name, person_key, site_key), v.name AS visit_name, v.person_key AS b, v.site_key AS visit_site,
    epoch_us(visit_datetime) - epoch_us(entry_datetime) AS gap_micros
FROM $1 e JOIN $2 v ON entry_day = visit_day
