-- The category of every stage name in a catalog or in a saved workbook, and of null.
WITH names AS (
    SELECT stage FROM stage_catalog
    UNION SELECT unnest(list_transform(cells, lambda cell: cell.text)) FROM saved_sheets
    UNION SELECT unnest(list_transform(statuses, lambda s: s.stage_name)) FROM refreshed_funnels
    UNION SELECT NULL
), ruled AS (
    SELECT stage, CASE
        WHEN name IN ('otorgado', 'leads ganados') THEN 1
        WHEN name = 'oferta' THEN 2
        WHEN name = 'oferta en espera' THEN 3
        WHEN name = 'documentacion' THEN 4
        WHEN name = 'capturado' THEN 5
        WHEN name IN ('lead perdido', 'no interesado') THEN 6
        WHEN name IN ('sin capacidad', 'sin capacidad (cartera)') THEN 7
        WHEN contains(name, '20') THEN 8 END AS rule_no
    FROM (SELECT stage, folded(stage) AS name FROM names)
)
SELECT stage AS ruled_stage, category_no, category, rule_no IS NULL AS unclassified
FROM ruled JOIN report_categories ON category_no = coalesce(rule_no, 7)
