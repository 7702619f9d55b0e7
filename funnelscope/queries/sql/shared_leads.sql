SELECT lead_id, count(*)::INT AS advisor_count,
       string_agg(advisor, ', ' ORDER BY advisor_no) AS advisor_names,
       if(max(criterion) = 'empate', 'tie', 'nested_name') AS cause
FROM advisor_leads_live JOIN advisors USING (advisor) LEFT JOIN lead_owner USING (lead_id)
GROUP BY lead_id
HAVING count(*) > 1
