SELECT lead_id, field, field_value
FROM (SELECT lead_id, max(fetch_no) AS fetch_no FROM all_fetches
    WHERE page_id IS NULL GROUP BY lead_id)
JOIN fetched_fields USING (fetch_no)
