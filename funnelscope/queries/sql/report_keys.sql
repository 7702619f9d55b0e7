WITH days AS (
    SELECT advisor, first_won_ts::DATE AS report_day, count(*) AS sales
    FROM live_portfolio
    WHERE first_won_ts IS NOT NULL
    GROUP BY ALL
), named AS (
    SELECT *, ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
               'septiembre',
               'octubre', 'noviembre', 'diciembre'][month(report_day)] AS month_name
    FROM days
)
SELECT advisor, report_day, sales,
       trim(regexp_replace(folded(advisor), '[^a-z0-9]+', '_', 'g'), '_') AS advisor_slug,
       month_name || strftime(report_day, '/%d') AS day_folder,
       upper(month_name) || strftime(report_day,
           ' %Y — REPORTE GENERAL DE EFECTIVIDAD — corte %d/%m/%Y')
           AS title
FROM named
