SELECT t.event_id, advisor, t.lead_id, tagged_ts, min(e.event_ts) AS moved_ts,
       date_diff('second', tagged_ts, moved_ts) AS wait_seconds
FROM advisor_taggings t
LEFT JOIN clean_events e ON e.lead_id = t.lead_id AND event_type = 'lead_status_changed'
    AND e.event_ts > tagged_ts AND e.event_ts <= tagged_ts + INTERVAL 86400 SECOND
GROUP BY t.event_id, advisor, t.lead_id, tagged_ts
