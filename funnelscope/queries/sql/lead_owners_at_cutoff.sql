SELECT lead_id, coalesce(string_agg(owner, ', ' ORDER BY advisor_no), '') AS owners,
       count(owner)::INT AS owner_count, coalesce(max(criterion), 'sin asesor') AS criterion
FROM (SELECT DISTINCT lead_id FROM advisor_tag_dates)
LEFT JOIN (SELECT * FROM owners_by_moment WHERE moment = '2026-09-29') USING (lead_id)
GROUP BY lead_id
