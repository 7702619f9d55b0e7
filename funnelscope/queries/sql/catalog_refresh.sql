WITH entries AS (
    SELECT catalog_no, pipeline_id AS funnel_id, generate_subscripts(statuses, 1) AS list_no,
           unnest(statuses) AS entry
    FROM refreshed_funnels
), placed AS (
    SELECT row_number() OVER (ORDER BY catalog_no, funnel_id, list_no)::INT AS catalog_pos,
           funnel_id, entry.status_id, entry.stage_name AS stage, entry.sort_no AS stage_sort,
           coalesce(
               (SELECT arg_max(funnel_alias, alias_no) FROM funnel_aliases
                WHERE pipeline_id = funnel_id),
               (SELECT last(f.funnel_name ORDER BY f.catalog_no) FROM refreshed_funnels f
                WHERE pipeline_id = funnel_id)) AS funnel
    FROM entries
    WHERE entry.status_id IS NOT NULL
), pulled AS (
    SELECT placed.*, category FROM placed JOIN stage_rules ON ruled_stage IS NOT DISTINCT FROM stage
    QUALIFY catalog_pos = min(catalog_pos) OVER (PARTITION BY funnel_id, status_id)
), stored AS (
    SELECT funnel_id, status_id, stage AS old_stage, category AS old_category
    FROM stage_catalog JOIN stage_rules ON ruled_stage IS NOT DISTINCT FROM stage
    QUALIFY catalog_pos = min(catalog_pos) OVER (PARTITION BY funnel_id, status_id)
), standing AS (
    SELECT funnel_id, status_id, count(*) AS leads FROM lead_cards GROUP BY ALL
)
SELECT funnel_id, status_id, catalog_pos, funnel, stage, stage_sort, old_stage,
       CASE WHEN old_category IS NULL THEN 'added' WHEN category IS NULL THEN 'removed'
            WHEN stage IS DISTINCT FROM old_stage THEN 'renamed' ELSE 'kept' END AS change,
       category, old_category, coalesce(leads, 0) AS leads
FROM (SELECT * FROM pulled FULL JOIN stored USING (funnel_id, status_id))
LEFT JOIN standing USING (funnel_id, status_id)
