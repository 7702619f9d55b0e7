WITH parsed AS (
    SELECT *, valid_json(body) AS doc FROM crm_pages
), listed AS (
    SELECT *, json_extract(doc -> '$._embedded', '$."' || entity || '"') AS items FROM parsed
), judged AS (
    SELECT *, CASE WHEN http_status = 204 THEN 'no_content'
                   WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN json_type(items) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
                   ELSE 'ok' END AS verdict
    FROM listed
)
SELECT page_id, entity, verdict,
       CASE WHEN verdict = 'ok' THEN json_array_length(items)::INT END AS item_count,
       verdict = 'ok' AND coalesce(json_type(doc, '$._links.next'), 'NULL') <> 'NULL' AS has_next
FROM judged
