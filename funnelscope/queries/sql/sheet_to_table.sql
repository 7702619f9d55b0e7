SELECT file_id, row_no, col_no, header,
       CASE WHEN cells[col_no].text <> '' THEN cells[col_no].kind END AS kind,
       nullif(cells[col_no].text, '') AS text
FROM filled_rows JOIN sheet_headers USING (file_id)
WHERE NOT is_header
