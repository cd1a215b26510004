SELECT * FROM @day_pairs($1, $2) WHERE matchable AND abs(gap_micros) <= 15 * 60e6
