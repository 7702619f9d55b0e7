WITH contested AS (
    SELECT lead_id, string_agg(advisor, ', ' ORDER BY advisor_no) AS candidates
    FROM advisor_tag_dates JOIN advisors USING (advisor)
    GROUP BY lead_id
    HAVING count(*) > 1
)
SELECT DISTINCT lead_id, candidates, mailbox, if(criterion = 'empate', NULL, owner) AS owner,
       criterion
FROM contested JOIN lead_cards USING (lead_id) JOIN owners_by_moment USING (lead_id)
WHERE moment = 'live'
