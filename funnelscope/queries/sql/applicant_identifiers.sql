-- What applicant_clusters links leads by; a lead without any has a null identifier.
WITH written AS (
    SELECT lead_id, folded(cell['curp'].text) AS code,
           list_transform([cell['telefono'].text, cell['telefono2'].text],
                          lambda phone: right(regexp_replace(phone, '[^0-9]', '', 'g'), 10))
                              AS phones
    FROM intake_rows JOIN intake_cells USING (file_id, row_no)
    WHERE lead_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM intake_sources WHERE list_contains(excluded_leads, lead_id::VARCHAR)
    )
)
SELECT lead_id, if(regexp_full_match(code, '[a-z0-9]{18}'), code, NULL) AS identifier FROM written
UNION
SELECT lead_id, unnest(list_filter(phones,
           lambda phone: len(phone) = 10 AND phone <> repeat(phone[1], 10)))
FROM written
