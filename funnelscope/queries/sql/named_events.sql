SELECT e.*, funnel, stage, category
FROM clean_events e
JOIN named_places ON place = [to_funnel_id, to_status_id]
JOIN stage_rules ON ruled_stage IS NOT DISTINCT FROM stage
WHERE event_type <> 'entity_tag_added'
