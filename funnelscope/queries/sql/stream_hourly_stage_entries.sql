SELECT date_trunc('hour', event_ts) AS hour_start,
       coalesce(if(folded(funnel) = '', stage, funnel || ': ' || stage), '(sin etapa)')
           AS stage_label,
       count(*) AS entries
FROM named_events
WHERE event_type = 'lead_status_changed'
GROUP BY hour_start, stage_label
