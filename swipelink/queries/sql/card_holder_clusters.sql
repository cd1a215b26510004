SELECT a AS card_no, min(b) AS holder_card, count(*) AS cluster_cards FROM @reachable(@card_links) GROUP BY a
