SELECT lead_id, (step - 1) // 100000 + 1 AS part_no, count(*) AS movements,
       string_agg(
           if(step = 1, coalesce(prev_stage, '(sin etapa previa)') || ' → ', '')
           || coalesce(stage_label, '(sin etapa)') || strftime(event_ts, ' (%d/%m/%Y %H:%M)'),
           ' → ' ORDER BY step) AS route
FROM classified_movements
GROUP BY lead_id, part_no
