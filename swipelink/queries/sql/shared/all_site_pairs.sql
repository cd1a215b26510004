SELECT l.site_key AS a, r.site_key AS b FROM @all_sites l JOIN @all_sites r ON l.site_key <= r.site_key
