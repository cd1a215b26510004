-- The recognised sites of the entries $1 among the visits $2.
SELECT entry_day, a AS site_key, b AS matched_lounge, ratio AS score
FROM @site_pairs($1, $2) JOIN @ratios(@sorted_sites(@site_pairs($1, $2))) USING (a, b)
WHERE ratio >= 85
QUALIFY row_number() OVER (PARTITION BY entry_day, a ORDER BY ratio DESC, first_id) = 1
