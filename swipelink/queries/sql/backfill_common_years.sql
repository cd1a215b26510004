SELECT * FROM @linked(@entries_of_common_years, @all_visits)
