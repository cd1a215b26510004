SELECT * FROM @audited(@matched(@entries_of_common_years, @all_visits))
