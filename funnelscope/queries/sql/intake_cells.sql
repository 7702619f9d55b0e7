-- Each data row of a usable sheet with its cells by folded header.
SELECT file_id, row_no, origin, map(list(header_key), list({kind: kind, text: text})) AS cell
FROM sheet_to_table
JOIN (SELECT file_id, header_key, min(col_no) AS col_no FROM sheet_headers GROUP BY ALL)
    USING (file_id, col_no)
JOIN sheet_validation USING (file_id)
WHERE verdict = 'ok'
GROUP BY file_id, row_no, origin
