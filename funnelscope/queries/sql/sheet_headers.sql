SELECT file_id, col_no, coalesce(cell.text, '') AS header, folded(cell.text) AS header_key
FROM (SELECT file_id, generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS cell
      FROM filled_rows WHERE is_header)
QUALIFY col_no <= max(col_no) FILTER (header_key <> '') OVER (PARTITION BY file_id)
