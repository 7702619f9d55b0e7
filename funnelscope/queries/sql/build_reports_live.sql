SELECT * EXCLUDE (moment) FROM effectiveness_by_moment WHERE moment = 'live'
