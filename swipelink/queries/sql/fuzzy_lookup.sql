SELECT * FROM @crosswalk(@entries, @visits)
