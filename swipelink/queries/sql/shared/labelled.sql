SELECT * FROM @scored(@reviewed_names) WHERE same_person IS NOT NULL
