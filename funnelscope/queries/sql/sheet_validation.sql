WITH sheets AS (
    SELECT file_id, arg_min(origin, row_no) AS origin FROM sheet_rows GROUP BY file_id
), required AS (
    SELECT origin, generate_subscripts(names, 1) AS position, unnest(names) AS name
    FROM (SELECT origin, [status_header, date_header, lead_header, fallback_header, intake_header]
                         || output_headers AS names FROM intake_sources)
), missing AS (
    SELECT file_id, arg_min(name, position) AS name
    FROM (SELECT *, folded(name) AS header_key FROM sheets JOIN required USING (origin))
    ANTI JOIN sheet_headers USING (file_id, header_key)
    WHERE name IS NOT NULL
    GROUP BY file_id
), sizes AS (
    SELECT file_id, count(*) - 1 AS data_rows FROM filled_rows GROUP BY file_id
)
SELECT file_id, origin,
       CASE WHEN source_no IS NULL THEN 'unknown_origin'
            WHEN sizes.data_rows IS NULL THEN 'empty'
            WHEN name IS NOT NULL THEN 'missing_column' ELSE 'ok' END AS verdict,
       if(verdict = 'missing_column', name, NULL) AS first_missing,
       coalesce(sizes.data_rows, 0) AS data_rows
FROM sheets
LEFT JOIN intake_sources USING (origin)
LEFT JOIN missing USING (file_id)
LEFT JOIN sizes USING (file_id)
