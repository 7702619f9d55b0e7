SELECT lead_id, part, folded(part) AS status_key
FROM (SELECT lead_id, unnest(string_split(business_status, ' | ')) AS part FROM history_leads)
WHERE status_key <> ''
