WITH last_page AS (
    SELECT items FROM catalog_page_lists
    WHERE entity = 'pipelines'
    ORDER BY fetched_at DESC, page_id DESC
    LIMIT 1
)
SELECT json_integer(json_extract(item, 'id')) AS pipeline_id, catalog_no,
       item ->> 'name' AS funnel_name,
       list_transform(json_extract(item, '$._embedded.statuses[*]'), lambda entry: {
           status_id: json_integer(json_extract(entry, 'id')),
           stage_name: json_extract_string(entry, 'name'),
           sort_no: json_integer(json_extract(entry, 'sort'))::INT
       }) AS statuses
FROM (SELECT generate_subscripts(items, 1)::INT AS catalog_no, unnest(items) AS item FROM last_page)
WHERE pipeline_id IS NOT NULL
UNION ALL BY NAME
SELECT * FROM crm_funnels WHERE NOT EXISTS (SELECT 1 FROM last_page)
