-- The stored fetches (page_id is null) and those of the next pull.
WITH stored AS (
    SELECT DISTINCT * FROM crm_leads
), pulled AS (
    SELECT (item ->> 'id')::BIGINT AS lead_id, fetched_at,
           (item ->> 'created_at')::BIGINT AS created_at,
           (item ->> 'responsible_user_id')::BIGINT AS responsible_user_id,
           (item ->> 'pipeline_id')::BIGINT AS pipeline_id,
           (item ->> 'status_id')::BIGINT AS status_id,
           list_transform(json_extract(item, '$.custom_fields_values[*]'), lambda field: {
               field_name: json_extract_string(field, 'field_name'),
               field_type: json_extract_string(field, 'field_type'),
               field_values: json_extract(field, '$.values[*].value')::VARCHAR[]
           }) AS custom_fields_values,
           item ->> '$._embedded.tags[*].name' AS tags, page_id, item_no
    FROM page_items
    WHERE entity = 'leads' AND (item ->> 'id') IS NOT NULL
)
SELECT row_number() OVER (ORDER BY lead_id, fetched_at, page_id NULLS FIRST, item_no) AS fetch_no, *
FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM pulled)
