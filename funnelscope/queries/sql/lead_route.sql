SELECT lead_id, count(*) AS movements,
       coalesce(max(prev_stage) FILTER (step = 1), '(sin etapa previa)') || string_agg(
           ' → ' || coalesce(stage_label, '(sin etapa)')
           || strftime(event_ts, ' (%d/%m/%Y %H:%M)'),
           '' ORDER BY step) AS route
FROM classified_movements
GROUP BY lead_id
