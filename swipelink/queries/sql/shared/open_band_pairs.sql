SELECT entry_id, visit_id, card_no, e.person_key AS a, v.person_key AS b, entry_day != visit_day AS other_day
FROM @entries e JOIN @all_visits v
    ON visit_datetime BETWEEN entry_datetime - INTERVAL 15 MINUTE AND entry_datetime + INTERVAL 15 MINUTE
WHERE matchable
