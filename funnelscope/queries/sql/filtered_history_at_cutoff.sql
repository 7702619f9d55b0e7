SELECT lead_id, step, event_ts, funnel, stage,
       if(step = max(step) OVER (PARTITION BY lead_id), c.tags_text, NULL) AS tags_text
FROM build_history JOIN lead_cards c USING (lead_id)
WHERE event_ts <= TIMESTAMP '2026-09-29 23:59:59'
  AND c.ruling_date BETWEEN DATE '2026-09-15' AND DATE '2026-09-29'
  AND lead_id IN (
      SELECT lead_id FROM lead_statuses
      WHERE status_key IN (SELECT folded(business_status) FROM business_statuses
          ORDER BY status_no LIMIT 2)
  )
