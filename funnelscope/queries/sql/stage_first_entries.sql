SELECT lead_id, coalesce(funnel, '(sin embudo)') || ' - ' || coalesce(stage, '(sin etapa)')
           AS stage_column,
       min(event_ts) AS first_ts, count(*) AS entries
FROM lead_movements
GROUP BY ALL
