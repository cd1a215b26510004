SELECT * FROM @audited(@matches)
