SELECT * FROM @scored(@band_pairs(@entries, @visits))
