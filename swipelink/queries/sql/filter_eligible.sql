SELECT * FROM lounge_entries WHERE card = 'Priority Pass' AND type = 'Main Passenger'
