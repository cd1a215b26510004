-- The matches of the entries $1 among the visits $2.
SELECT * FROM @winners(@scored(@band_pairs($1, $2))) WHERE score >= 62
