SELECT * FROM @day_pairs(@entries, @visits) WHERE matchable AND abs(gap_micros) <= 30 * 60e6
