SELECT * FROM @linked(@entries, @visits)
