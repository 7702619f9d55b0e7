SELECT file_id, row_no, origin, effective_date,
       row_number() OVER (PARTITION BY origin, effective_date ORDER BY file_id, row_no)
           AS day_place,
       list_transform(output_headers, lambda header: cell[folded(header)].text) AS cell_texts
FROM intake_rows JOIN intake_cells USING (file_id, row_no, origin) JOIN intake_sources
    USING (origin)
WHERE outcome = 'kept'
