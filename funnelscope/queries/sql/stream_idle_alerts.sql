WITH changes AS (
    SELECT event_id, lead_id, category, event_ts + INTERVAL 72 HOUR AS alert_ts,
           lead(event_ts) OVER (PARTITION BY lead_id ORDER BY event_no) AS resolved_ts,
           max(event_ts) OVER () AS clock
    FROM named_events
    WHERE event_type = 'lead_status_changed'
)
SELECT * EXCLUDE (clock)
FROM changes
WHERE category IN ('OFERTA', 'OFERTA EN ESPERA', 'DOCUMENTACION', 'CAPTURADO')
  AND (resolved_ts > alert_ts OR (resolved_ts IS NULL AND alert_ts < clock))
