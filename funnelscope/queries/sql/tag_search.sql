SELECT lead_id, step, event_ts, funnel, prev_stage, stage
FROM lead_movements JOIN lead_cards USING (lead_id)
WHERE contains(lower(strip_accents(tags_text)), 'rene zarvinones')
