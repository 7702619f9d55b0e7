SELECT trimmed(part) AS status, count(DISTINCT lead_id) AS leads
FROM lead_statuses
WHERE status_key NOT IN (SELECT folded(business_status) FROM business_statuses)
GROUP BY status
