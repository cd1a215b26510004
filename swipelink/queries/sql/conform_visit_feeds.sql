SELECT feed, visit_id, visit_datetime, name, site_key, card_no FROM @keyed(@feed_rows)
