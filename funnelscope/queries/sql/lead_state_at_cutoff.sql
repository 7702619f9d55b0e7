SELECT * EXCLUDE (moment) FROM states_by_moment WHERE moment = '2026-09-29'
