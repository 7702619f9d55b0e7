-- The good pages of users and funnels, each with its list of items.
WITH listed AS (
    SELECT *, json_extract(valid_json(body), '$._embedded.' || entity) AS items
    FROM crm_catalog_pages
    WHERE http_status = 200
)
SELECT page_id, fetched_at, entity, json_extract(items, '$[*]') AS items
FROM listed
WHERE json_type(items) = 'ARRAY'
