-- The movements built from scratch on the stored and the pulled cards and events together.
WITH combined AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, page_id NULLS FIRST, item_no, event_no)
               AS position
    FROM (SELECT * FROM clean_events UNION ALL BY NAME SELECT * FROM event_page_ingest WHERE is_new)
    WHERE event_ts IS NOT NULL
), firsts AS (
    SELECT * FROM combined QUALIFY position = min(position) OVER (PARTITION BY lead_id, event_type)
), moves AS (
    SELECT lead_id, row_number() OVER (PARTITION BY lead_id ORDER BY position) AS seq, event_ts,
           [to_funnel_id, to_status_id] AS entered, [from_funnel_id, from_status_id] AS departed
    FROM combined
    WHERE event_type = 'lead_status_changed'
    UNION ALL
    SELECT c.lead_id, 0, coalesce(c.created_ts, a.event_ts),
           CASE WHEN a.lead_id IS NOT NULL THEN [a.to_funnel_id, a.to_status_id]
                WHEN m.lead_id IS NOT NULL THEN [m.from_funnel_id, m.from_status_id]
                ELSE [c.funnel_id, c.status_id] END, NULL
    FROM card_upsert c
    LEFT JOIN firsts a ON a.lead_id = c.lead_id AND a.event_type = 'lead_added'
    LEFT JOIN firsts m ON m.lead_id = c.lead_id AND m.event_type = 'lead_status_changed'
)
SELECT lead_id, row_number() OVER (PARTITION BY lead_id ORDER BY event_ts, seq)::INT AS step,
       seq::INT AS seq, event_ts, e.funnel, e.stage, d.funnel AS prev_funnel, d.stage AS prev_stage
FROM moves
LEFT JOIN named_places e ON e.place = entered
LEFT JOIN named_places d ON d.place = departed
WHERE event_ts IS NOT NULL AND lead_id IN (SELECT lead_id FROM card_upsert)
