SELECT * FROM @keyed(@pass_rows)
