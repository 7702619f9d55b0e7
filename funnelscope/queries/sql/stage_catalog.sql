WITH entries AS (
    SELECT catalog_no, pipeline_id AS funnel_id, generate_subscripts(statuses, 1) AS list_no,
           unnest(statuses) AS entry
    FROM crm_funnels
)
SELECT row_number() OVER (ORDER BY catalog_no, funnel_id, list_no)::INT AS catalog_pos, funnel_id,
       entry.status_id, entry.stage_name AS stage, entry.sort_no AS stage_sort, funnel, funnel_order
FROM entries JOIN funnel_names USING (funnel_id)
WHERE entry.status_id IS NOT NULL
