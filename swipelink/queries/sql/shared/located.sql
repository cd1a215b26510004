-- The entries $1 with their matched lounge among the visits $2.
SELECT e.*, coalesce(matched_lounge, '') AS matched_lounge, c.score AS site_score
FROM $1 e LEFT JOIN @crosswalk($1, $2) c USING (entry_day, site_key)
