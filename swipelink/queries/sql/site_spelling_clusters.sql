SELECT a AS site_key, own.row_count, first(b ORDER BY other.row_count DESC, b) AS main_site_key, count(*) AS spellings
FROM @reachable(@site_links)
JOIN @all_sites own ON own.site_key = a
JOIN @all_sites other ON other.site_key = b
GROUP BY ALL
