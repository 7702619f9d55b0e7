SELECT pipeline_id AS funnel_id, coalesce(funnel_alias, funnel_name) AS funnel,
       coalesce(alias_no, (SELECT coalesce(max(alias_no), 0) + 1 FROM funnel_aliases))
           AS funnel_order
FROM crm_funnels
FULL JOIN (
    SELECT pipeline_id, arg_max(funnel_alias, alias_no) AS funnel_alias, max(alias_no) AS alias_no
    FROM funnel_aliases
    GROUP BY pipeline_id
) USING (pipeline_id)
