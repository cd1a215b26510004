SELECT * FROM @linked(@corrected_entries, @visits)
