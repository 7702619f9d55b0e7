SELECT r.* FROM intake_rows r JOIN intake_sources USING (origin)
WHERE outcome = 'kept' AND lead_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY intake_ts NULLS LAST, source_no, file_id,
    row_no) = 1
