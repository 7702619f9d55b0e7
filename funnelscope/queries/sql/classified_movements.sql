SELECT m.*, category,
       CASE WHEN folded(funnel) = '' THEN stage ELSE funnel || ': ' || stage END AS stage_label,
       lag(event_ts) OVER by_step AS prev_ts, lead(event_ts) OVER by_step AS next_ts,
       lag(funnel) OVER by_step AS earlier_funnel
FROM lead_movements m JOIN stage_rules ON ruled_stage IS NOT DISTINCT FROM stage
WINDOW by_step AS (PARTITION BY lead_id ORDER BY step)
