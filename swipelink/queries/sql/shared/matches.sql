SELECT * FROM @matched(@entries, @visits)
