SELECT coalesce(stage, '(sin etapa)') AS stage, category_no, r.category,
       category_no <= 6 AS closable,
       unclassified, count(*) AS leads
FROM lead_state JOIN stage_rules r ON ruled_stage IS NOT DISTINCT FROM stage
GROUP BY ALL
