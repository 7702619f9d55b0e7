WITH reports AS (
    SELECT *, list_transform(cells, lambda cell: nullif(cell.text, '')) AS texts,
           string_split(folder, '/')[-1] || 'reporte_individual_' AS stem,
           try_cast(regexp_extract(string_split(folder, '/')[-3], '^\d{4}-\d\d-\d\d$') AS DATE)
               AS report_day
    FROM saved_packages
    WHERE starts_with(file_name, stem) AND ends_with(file_name, '.xlsx')
), layouts AS (
    SELECT file_id, least(list_position(texts, 'LEAD'), list_position(texts, 'LEAD_ID')) AS lead_at,
           least(list_position(texts, 'ETAPA ACTUAL'), list_position(texts, 'ETAPA_ACTUAL'))
               AS stage_at,
           least(list_position(texts, 'FECHA OTORGADO'), list_position(texts, 'FECHA_OTORGADO'))
               AS won_at,
           least(list_position(texts, 'EMBUDO'), list_position(texts, 'EMBUDO_ACTUAL')) AS funnel_at,
           list_position(texts, 'ESTATUS DE NEGOCIO') AS status_at,
           list_position(texts, 'MONTO OTORGADO') AS amount_at
    FROM reports
    WHERE sheet = 'Estado actual' AND row_no = 1
), names AS (
    SELECT file_id, nullif(trimmed(texts[2]), '') AS name
    FROM reports
    WHERE sheet = 'Resumen' AND row_no = 2
), sold AS (
    SELECT folder, file_id, row_no, report_day,
           coalesce(name, array_to_string(list_transform(
               string_split(file_name[len(stem) + 1:-6], '_'),
               lambda word: upper(word[1]) || lower(word[2:])), ' ')) AS advisor,
           whole_number(trimmed(texts[lead_at])) AS lead_id,
           (texts[lead_at] IS NOT NULL)::BIGINT AS sales, cell_time(cells[won_at]) AS first_won_ts,
           texts[funnel_at] AS funnel, texts[stage_at] AS stage,
           texts[status_at] AS business_status, money(texts[amount_at]) AS amount
    FROM reports JOIN layouts USING (file_id) LEFT JOIN names USING (file_id)
    WHERE sheet = 'Estado actual' AND row_no > 1 AND first_won_ts::DATE = report_day
)
SELECT folder,
       row_number() OVER (PARTITION BY folder ORDER BY advisor, lead_id NULLS LAST, file_id, row_no)
           AS place,
       * EXCLUDE (folder, file_id, row_no)
FROM sold
UNION ALL BY NAME
SELECT folder, count(*) + 1 AS place, report_day, 'TOTAL' AS advisor, sum(sales)::BIGINT AS sales,
       coalesce(sum(amount), 0) AS amount
FROM sold
GROUP BY folder, report_day
