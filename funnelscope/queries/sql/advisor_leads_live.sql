SELECT advisor, lead_id, origin
FROM candidate_pairs LEFT JOIN lead_owner USING (lead_id)
WHERE owner IS NULL OR folded(owner) = folded(advisor)
