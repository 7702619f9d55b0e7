SELECT file_id, if(used_fallback, 'fallback', 'undated') AS reason, origin, count(*) AS row_count,
       array_to_string(list(row_no ORDER BY row_no)[:10], ', ') || if(count(*) > 10, '...', '')
           AS examples
FROM intake_rows
WHERE outcome NOT IN ('status', 'lead') AND (used_fallback OR outcome = 'undated')
GROUP BY file_id, reason, origin
