SELECT file_id, row_no, col_no, cell_time({kind: kind, text: text}) AS cell_ts,
       cell_ts::DATE AS cell_date
FROM sheet_to_table JOIN sheet_headers USING (file_id, col_no)
WHERE text IS NOT NULL AND starts_with(header_key, 'fecha')
