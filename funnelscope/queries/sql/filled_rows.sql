SELECT *, row_no = min(row_no) OVER (PARTITION BY file_id) AS is_header
FROM sheet_rows
WHERE len(list_filter(cells, lambda cell: cell.text <> '')) > 0
