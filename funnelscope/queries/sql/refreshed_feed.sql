WITH last_copies AS (
    SELECT item ->> 'id' AS event_id, item
    FROM page_items
    WHERE entity = 'events' AND (item ->> 'created_at') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY fetched_at DESC, page_id DESC, item_no DESC) = 1
)
SELECT * FROM crm_events
UNION ALL BY NAME
SELECT event_id, event_type, lead_id AS entity_id, (item ->> 'created_at')::BIGINT AS created_at,
       (SELECT max(feed_no) FROM crm_events) + row_number() OVER (ORDER BY page_id, item_no)
           AS feed_no,
       item ->> 'value_before' AS value_before, item ->> 'value_after' AS value_after
FROM event_page_ingest JOIN last_copies USING (event_id)
WHERE is_new
