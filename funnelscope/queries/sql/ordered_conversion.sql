WITH paths AS (
    SELECT origin, string_agg('<' || m.category || '>', '' ORDER BY step) AS path
    FROM history_leads JOIN classified_movements m USING (lead_id)
    GROUP BY origin, lead_id
), levels (level, milestone, pattern) AS (
    VALUES (0, 'TODOS', '%'), (1, 'OFERTA', '%<OFERTA>%'),
           (2, 'DOCUMENTACION', '%<OFERTA>%<DOCUMENTACION>%'),
           (3, 'CAPTURADO', '%<OFERTA>%<DOCUMENTACION>%<CAPTURADO>%'),
           (4, 'GANADOS', '%<OFERTA>%<DOCUMENTACION>%<CAPTURADO>%<GANADOS>%')
), reached AS (
    SELECT origin, level, milestone, count(*) FILTER (path LIKE pattern) AS leads
    FROM paths, levels
    GROUP BY ALL
)
SELECT *, coalesce(leads / nullif(lag(leads, 1, leads) OVER (PARTITION BY origin ORDER BY level),
           0), 0)
    AS step_rate
FROM reached
