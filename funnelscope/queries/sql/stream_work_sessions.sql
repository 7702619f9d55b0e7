WITH paused AS (
    SELECT *, date_diff('second', lag(event_ts) OVER (PARTITION BY lead_id ORDER BY event_ts),
               event_ts) AS pause
    FROM typed_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY lead_id ORDER BY event_ts)
               AS session
    FROM paused
)
SELECT lead_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (event_type = 'lead_status_changed') AS changes
FROM numbered
GROUP BY lead_id, session
