SELECT lead_id, event_ts AS last_ts, funnel, stage, category,
       count(*) FILTER (event_type = 'lead_status_changed') OVER (PARTITION BY lead_id) AS changes
FROM named_events
QUALIFY event_no = max(event_no) OVER (PARTITION BY lead_id)
