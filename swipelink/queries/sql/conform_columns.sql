SELECT * RENAME (airport_code AS lounge_code) FROM pass_visits
