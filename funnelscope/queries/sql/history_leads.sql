SELECT s.*, origin, intake_ts, effective_date, status, file_id, row_no
FROM lead_state s JOIN chosen_intake_rows USING (lead_id)
WHERE lead_id IN (SELECT lead_id FROM build_history)
