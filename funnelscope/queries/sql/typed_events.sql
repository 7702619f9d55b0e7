WITH parsed AS (
    SELECT *, valid_json(value_before) AS was, valid_json(value_after) AS now
    FROM (SELECT DISTINCT * FROM crm_events WHERE entity_id IS NOT NULL AND created_at > 0)
), stages AS (
    SELECT *, coalesce(was -> '$[0].lead_status', was -> '$.lead_status') AS old_stage,
           coalesce(now -> '$[0].lead_status', now -> '$.lead_status') AS new_stage
    FROM parsed
)
SELECT event_id, feed_no, event_type, entity_id AS lead_id, local_time(created_at) AS event_ts,
       json_integer(json_extract(old_stage, 'pipeline_id')) AS from_funnel_id,
       json_integer(json_extract(old_stage, 'id')) AS from_status_id,
       json_integer(json_extract(new_stage, 'pipeline_id')) AS to_funnel_id,
       json_integer(json_extract(new_stage, 'id')) AS to_status_id,
       coalesce(CASE WHEN event_type = 'entity_tag_added'
                THEN list_filter(now ->> '$[*].tag.name', lambda tag: tag <> '') END, [])
                    AS added_tags
FROM stages
