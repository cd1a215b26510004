SELECT * FROM @all_visits WHERE trim(card_no, '0') != ''
