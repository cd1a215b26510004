SELECT unnest([s.a, s.b]) AS a, unnest([s.b, s.a]) AS b FROM @ratios(@sorted_sites(@all_site_pairs)) s WHERE ratio >= 85
