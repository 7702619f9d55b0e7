SELECT lead_id, intake_ts, origin FROM chosen_intake_rows
