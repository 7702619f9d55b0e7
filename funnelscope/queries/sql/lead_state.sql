SELECT * EXCLUDE (moment) FROM states_by_moment WHERE moment = 'live'
