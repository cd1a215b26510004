SELECT * FROM @linked(@entries, @keyed(@reader_rows))
