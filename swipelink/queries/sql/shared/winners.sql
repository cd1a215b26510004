-- Each entry's best pair among the scored pairs $1.
SELECT * FROM $1 QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY score DESC, visit_id) = 1
