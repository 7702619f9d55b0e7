SELECT lead_id, step, event_ts,
       CASE WHEN folded(earlier_funnel) = '' THEN prev_stage
            ELSE earlier_funnel || ': ' || prev_stage END AS prev_label,
       stage_label, rounded_days(date_diff('second', prev_ts, event_ts)) AS days_prev,
       rounded_days(date_diff('second', event_ts, coalesce(next_ts, TIMESTAMP '2026-10-10')))
           AS days_in_stage,
       step = movements AS is_last, s.category
FROM classified_movements JOIN lead_state s USING (lead_id)
