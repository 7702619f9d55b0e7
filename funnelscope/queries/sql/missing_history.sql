SELECT h.lead_id, origin, if(c.lead_id IS NULL, 'no_card', 'no_movements') AS reason
FROM build_cohort h LEFT JOIN lead_cards c ON c.lead_id = h.lead_id
WHERE h.lead_id NOT IN (SELECT lead_id FROM build_history)
  AND (ruling_date IS NULL OR ruling_date <= DATE '2026-09-29')
