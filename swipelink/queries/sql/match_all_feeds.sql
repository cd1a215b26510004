SELECT entry_id, feed, visit_id, score, card_no
FROM @scored(@band_pairs(@entries, @keyed(@feed_rows)))
WHERE score >= 62
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY score DESC, feed, visit_id) = 1
