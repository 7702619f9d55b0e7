WITH picked AS (
    SELECT *, cell[folded(lead_header)] AS lead_cell, cell[folded(status_header)] AS status_cell,
           cell[folded(intake_header)] AS intake_cell, cell[folded(date_header)] AS date_cell,
           if(fallback_header IS NULL, NULL, cell[folded(fallback_header)]) AS fallback_cell
    FROM intake_cells JOIN intake_sources USING (origin)
), typed AS (
    SELECT *, trimmed(coalesce(lead_cell.text, '')) AS lead_text,
           folded(status_cell.text) AS status,
           cell_time(intake_cell) AS intake_ts, cell_time(date_cell)::DATE AS main_date,
           cell_time(fallback_cell)::DATE AS fallback_date,
           list_transform(kept_statuses, lambda kept: folded(kept)) AS kept_keys
    FROM picked
)
SELECT file_id, row_no, origin,
       if(lead_cell.kind = 'number', regexp_replace(lead_text, '^([+-]?\d+)\.0+$', '\1'), lead_text)
           AS lead_key,
       whole_number(lead_key) AS lead_id, status, intake_ts,
       coalesce(main_date, fallback_date) AS effective_date,
       main_date IS NULL AND fallback_date IS NOT NULL AS used_fallback,
       CASE WHEN NOT list_contains(kept_keys, status) THEN 'status'
            WHEN list_contains(excluded_leads, lead_key) THEN 'lead'
            WHEN effective_date IS NULL THEN 'undated'
            WHEN effective_date NOT BETWEEN DATE '2026-09-01' AND DATE '2026-09-29' THEN 'outside'
            ELSE 'kept' END AS outcome
FROM typed
