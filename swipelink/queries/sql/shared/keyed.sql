-- $1 with the keys of its columns name and site.
SELECT r.*, p.key AS person_key, s.key AS site_key
FROM $1 r
JOIN @person_keys($1) p ON r.name IS NOT DISTINCT FROM p.name
JOIN @site_keys($1) s ON r.site IS NOT DISTINCT FROM s.site
