-- The names of every pair of ids that an event or a card mentions.
WITH places AS (
    SELECT from_funnel_id AS funnel_id, from_status_id AS status_id FROM typed_events
    UNION SELECT to_funnel_id, to_status_id FROM typed_events
    UNION SELECT from_funnel_id, from_status_id FROM event_page_ingest
    UNION SELECT to_funnel_id, to_status_id FROM event_page_ingest
    UNION SELECT pipeline_id, status_id FROM all_fetches
)
SELECT [p.funnel_id, p.status_id] AS place, coalesce(f.funnel, p.funnel_id::VARCHAR) AS funnel,
       c.stage
FROM places p
LEFT JOIN funnel_names f ON f.funnel_id = p.funnel_id
LEFT JOIN stage_catalog c ON c.status_id = p.status_id
QUALIFY row_number() OVER (
    PARTITION BY p.funnel_id, p.status_id
    ORDER BY c.funnel_id IS DISTINCT FROM p.funnel_id, c.catalog_pos
) = 1
