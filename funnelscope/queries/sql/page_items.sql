WITH lists AS (
    SELECT page_id, fetched_at, entity,
           json_extract(json_extract(valid_json(body), '$._embedded.' || entity), '$[*]') AS items
    FROM crm_pages
    WHERE page_id IN (SELECT page_id FROM page_validation WHERE verdict = 'ok')
)
SELECT page_id, fetched_at, entity, generate_subscripts(items, 1)::INT AS item_no,
       unnest(items) AS item
FROM lists
