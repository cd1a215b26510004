SELECT
    visit_id, time, name, loaded_at, airport_code AS site, priority_pass_number AS card_no,
    if(year(utc) BETWEEN 1 AND 9999, utc, NULL) AS visit_datetime, visit_datetime::DATE AS visit_day
FROM pass_visits LEFT JOIN @text_times(pass_visits) USING (time)
