SELECT log_year FROM @year_coverage WHERE is_common
