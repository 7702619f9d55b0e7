SELECT lead_id, step, event_ts, funnel, stage, prev_stage,
       rounded_days(date_diff('second', prev_ts, event_ts)) AS days_prev,
       created_ts, mailbox, business_status, ruling_raw, ruling_date, amount_raw, amount,
       loss_reason,
       if(row_number() OVER (PARTITION BY lead_id ORDER BY event_ts DESC, step) = 1, tags_text,
           NULL)
           AS tags_text
FROM classified_movements JOIN lead_cards USING (lead_id) JOIN build_cohort USING (lead_id)
WHERE ruling_date IS NULL OR ruling_date <= DATE '2026-09-29'
