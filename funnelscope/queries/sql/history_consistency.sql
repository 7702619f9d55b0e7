WITH compared AS (
    SELECT *, seq > 0 AND step > 1 AND (prev_funnel IS DISTINCT FROM lag(funnel) OVER by_step
                                        OR prev_stage IS DISTINCT FROM lag(stage) OVER by_step)
                                            AS is_gap
    FROM lead_movements
    WINDOW by_step AS (PARTITION BY lead_id ORDER BY step)
), per_lead AS (
    SELECT lead_id, count(*) FILTER (is_gap) AS gaps, min(step) FILTER (is_gap) AS first_gap_step,
           min(seq) > 0 AS no_creation, bool_or(seq = 0 AND step > 1) AS created_late
    FROM compared
    GROUP BY lead_id
)
SELECT per_lead.*, s.funnel IS DISTINCT FROM p.funnel OR s.stage IS DISTINCT FROM p.stage
           AS card_differs
FROM per_lead
JOIN lead_state s USING (lead_id)
JOIN lead_cards USING (lead_id)
JOIN named_places p ON place = [funnel_id, status_id]
WHERE gaps > 0 OR no_creation OR created_late OR card_differs
