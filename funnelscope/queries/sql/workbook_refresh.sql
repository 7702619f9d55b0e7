WITH judged AS (
    SELECT *, coalesce(http_status < 400 AND starts_with(hex(payload), '504B'), false) AS is_good,
           row_number() OVER (ORDER BY fetched_at, download_id) AS position
    FROM workbook_files
)
SELECT file_name, count(*) AS downloads, count(*) FILTER (NOT is_good) AS rejected,
       arg_max(download_id, position) FILTER (is_good) AS download_id,
       arg_max(origin, position) FILTER (is_good) AS origin,
       arg_max(octet_length(payload), position) FILTER (is_good) AS size_bytes,
       NOT arg_max(is_good, position) AS stale
FROM judged
GROUP BY file_name
