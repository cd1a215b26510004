SELECT
    visit_id, time, name, lounge_code AS site, priority_pass_number AS card_no,
    epoch_ms(if(time BETWEEN -62135596800000 AND 253402300799999, time, NULL)) AS visit_datetime,
    visit_datetime::DATE AS visit_day
FROM reader_visits
