SELECT * EXCLUDE (moment) FROM effectiveness_by_moment WHERE moment = '2026-09-29'
