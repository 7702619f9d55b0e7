SELECT advisor, lead_id, step, event_ts, funnel, stage
FROM build_history
JOIN (SELECT DISTINCT advisor, lead_id
      FROM build_history JOIN advisors ON tags_text LIKE '%' || advisor || '%') USING (lead_id)
WHERE lead_id IN (SELECT lead_id FROM build_history WHERE funnel = 'CIERRES')
