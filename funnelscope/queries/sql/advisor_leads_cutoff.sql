SELECT advisor, lead_id, origin FROM portfolios_by_cutoff WHERE moment = '2026-09-29'
