-- The exact figures that approx_busiest_leads estimates, for every lead.
SELECT event_ts::DATE AS event_day, lead_id,
       (sum(count(*)) OVER (PARTITION BY event_day))::BIGINT AS day_events, count(*) AS lead_events
FROM typed_events
GROUP BY event_day, lead_id
