SELECT event_id, lead_id, event_type, event_ts, event_ts::DATE AS event_day, to_funnel_id,
       to_status_id
FROM clean_events
