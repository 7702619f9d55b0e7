SELECT advisor, lead_id, origin
FROM history_leads h JOIN lead_cards USING (lead_id) JOIN advisors ON contains(h.tags_text, advisor)
WHERE ruling_raw IS NOT NULL AND lead_id IN (
    SELECT lead_id FROM lead_statuses
    WHERE status_key IN (SELECT folded(business_status) FROM business_statuses)
)
