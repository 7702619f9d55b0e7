WITH reports AS (
    SELECT *, list_transform(cells, lambda cell: nullif(cell.text, '')) AS texts,
           string_split(folder, '/')[-1] || 'reporte_individual_' AS stem
    FROM saved_sheets
    WHERE starts_with(file_name, stem) AND ends_with(file_name, '.xlsx')
), layouts AS (
    SELECT file_id, least(list_position(texts, 'LEAD'), list_position(texts, 'LEAD_ID')) AS lead_at,
           least(list_position(texts, 'ETAPA ACTUAL'), list_position(texts, 'ETAPA_ACTUAL'))
               AS stage_at,
           list_position(texts, 'MONTO OTORGADO') AS amount_at,
           list_position(texts, 'GANADO') AS won_at,
           list_position(texts, 'MOTIVO LEAD PERDIDO') AS reason_at
    FROM reports
    WHERE sheet = 'Estado actual' AND row_no = 1
), names AS (
    SELECT file_id, nullif(trimmed(texts[2]), '') AS name FROM reports WHERE sheet = 'Resumen'
               AND row_no = 2
)
SELECT file_id, row_no, folder,
       coalesce(name, array_to_string(list_transform(string_split(file_name[len(stem) + 1:-6], '_'),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' '))
                                          AS advisor,
       whole_number(trimmed(texts[lead_at])) AS lead_id, texts[stage_at] AS stage,
       money(texts[amount_at]) AS amount,
       if(category_no = 6 AND regexp_matches(folded(texts[reason_at]),
              'sin capacidad|ley 97|sin nomina/no vigente'), 'SIN CAPACIDAD', r.category)
                  AS category,
       if(won_at IS NULL, category_no = 1, texts[won_at] IS NOT DISTINCT FROM 'TRUE') AS won
FROM reports
LEFT JOIN layouts USING (file_id)
LEFT JOIN names USING (file_id)
JOIN stage_rules r ON ruled_stage IS NOT DISTINCT FROM texts[stage_at]
WHERE sheet = 'Estado actual' AND row_no > 1
