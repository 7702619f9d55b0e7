WITH sections (section_no, kind) AS (
    VALUES (1, 'varias_asesores'), (2, 'dictamen_posterior'), (3, 'dictamen_sin_estatus'),
           (4, 'sin_fecha_dictamen'), (5, 'sin_estatus'), (6, 'sin_asesor'), (7, 'no_encontrados')
), tagged AS (
    SELECT lead_id, string_agg(
               advisor || ' (' || coalesce(strftime(tagged_ts, '%d/%m/%Y %H:%M'), 'sin fecha')
                   || ')',
               ', ' ORDER BY advisor_no) AS listing
    FROM advisor_tag_dates JOIN advisors USING (advisor)
    GROUP BY lead_id
)
SELECT section_no, 0::BIGINT AS line_no, kind || ' (' || count(lead_id) || '):' AS line
FROM sections LEFT JOIN anomaly_report USING (kind)
GROUP BY section_no, kind
UNION ALL
SELECT section_no, row_number() OVER (PARTITION BY kind ORDER BY lead_id),
       lead_id || CASE section_no
    WHEN 1 THEN ': ' || listing || ' -> '
        || coalesce('asignado a ' || owner || ' (por ' || criterion || ')',
            'empate: cuenta para todos')
        || coalesce(' | buzón: ' || nullif(mailbox, ''), '')
    WHEN 2 THEN strftime(a.ruling_date, ': FECHA DICTAMEN %d/%m/%Y')
    ELSE '' END
FROM sections
JOIN anomaly_report a USING (kind)
LEFT JOIN tagged USING (lead_id)
LEFT JOIN lead_cards USING (lead_id)
