SELECT a.lead_id, coalesce(a.stage_label, '(sin etapa)') AS from_label,
       coalesce(b.stage_label, '(sin etapa)') AS to_label,
       date_diff('second', a.event_ts, b.event_ts) AS seconds
FROM classified_movements a JOIN classified_movements b ON b.lead_id = a.lead_id
    AND b.step = a.step + 1
