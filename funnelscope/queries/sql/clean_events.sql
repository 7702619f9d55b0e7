SELECT event_id, lead_id,
       row_number() OVER (PARTITION BY lead_id ORDER BY event_ts, feed_no, event_id)::INT
           AS event_no,
       event_type, event_ts, from_funnel_id, from_status_id, to_funnel_id, to_status_id, added_tags
FROM typed_events
WHERE event_type IN ('lead_added', 'lead_status_changed', 'entity_tag_added')
