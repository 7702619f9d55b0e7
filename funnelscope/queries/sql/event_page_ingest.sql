WITH items AS (
    SELECT *, item ->> 'id' AS event_id,
           row_number() OVER (ORDER BY fetched_at, page_id, item_no) AS arrival
    FROM page_items
    WHERE entity = 'events' AND (item ->> 'id') IS NOT NULL AND (item ->> 'created_at') IS NOT NULL
), per_event AS (
    SELECT event_id, arg_max(item, arrival)::JSON AS item, arg_min(page_id, arrival) AS page_id,
           arg_min(item_no, arrival) AS item_no, count(*) AS copies
    FROM items
    GROUP BY event_id
), stages AS (
    SELECT *, (item ->> 'created_at')::BIGINT AS created_at,
           coalesce(item -> '$.value_before[0].lead_status', item -> '$.value_before.lead_status')
               AS was,
           coalesce(item -> '$.value_after[0].lead_status', item -> '$.value_after.lead_status')
               AS now
    FROM per_event
)
SELECT event_id, item ->> 'type' AS event_type, (item ->> 'entity_id')::BIGINT AS lead_id,
       CASE WHEN created_at > 0 THEN local_time(created_at) END AS event_ts,
       json_integer(json_extract(was, 'pipeline_id')) AS from_funnel_id,
       json_integer(json_extract(was, 'id')) AS from_status_id,
       json_integer(json_extract(now, 'pipeline_id')) AS to_funnel_id,
       json_integer(json_extract(now, 'id')) AS to_status_id,
       page_id, item_no, copies, event_id NOT IN (SELECT event_id FROM crm_events) AS is_new
FROM stages
