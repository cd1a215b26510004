SELECT * FROM @audited(@matched(@entries, @keyed(@sheet_rows)))
