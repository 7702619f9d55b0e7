WITH lost AS (
    SELECT advisor, p.category, count(*) OVER (PARTITION BY advisor) AS losses,
           list_distinct(list_transform(string_split(loss_reason, ' | '),
                                        lambda part: nullif(folded(part), ''))) AS reasons
    FROM live_portfolio p JOIN stage_rules r ON ruled_stage = stage
    WHERE r.category = 'LEAD PERDIDO'
)
SELECT advisor, reason, count(*) AS leads,
       count(*) FILTER (category = 'SIN CAPACIDAD') AS reclassified,
       count(*) / max(losses) AS share,
       row_number() OVER (PARTITION BY advisor ORDER BY count(*) DESC, reason)::INT AS place
FROM (SELECT *, unnest(if(len(reasons) > 0, reasons, ['(sin motivo)'])) AS reason FROM lost)
GROUP BY advisor, reason
